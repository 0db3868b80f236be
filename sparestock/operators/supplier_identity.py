"""Entity resolution for supplier names.

Spellings that differ only in case, accents, spaces or punctuation normalize to one *name*. A name
missing from the terms table is linked to a higher-ranked one if they differ only by a missing
legal form, by one typo, or by trailing words, in that order of preference. Signatures act as
blocking keys and only the top candidate per signature is kept, which avoids pairwise comparison.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_union,
    col,
    count,
    explode,
    expr,
    get,
    ifnull,
    isnotnull,
    length,
    lit,
    max_by,
    posexplode,
    regexp_replace,
    split,
    struct,
    translate,
    trim,
    upper,
    when,
)

from sparestock.config import ALL, NO_SUPPLIER
from sparestock.functions.text import id_stem, single_char_deletions, stripped, text_key
from sparestock.operators.doubling import traverse_ancestors
from sparestock.operators.keys import stack
from sparestock.operators.orders import is_open, get_latest_order_headers
from sparestock.operators.skew import skew_aware_join
from sparestock.parallel import spread
from sparestock.sources.scratch import materialize

TERMS_TABLE = "supplier_terms"

# Priority of each source table's spelling; higher wins. Buyers maintain the first three tables.
SOURCE_PRIORITY = {
    TERMS_TABLE: 3,
    "products": 2,
    "purchase_orders": 1,
    "invoice_exports": 0,
    "invoice_ledger": 0,
}

# Legal form suffixes of company names, with dots removed.
LEGAL_FORMS = (
    "SA",
    "SAS",
    "SAU",
    "SACI",
    "SRL",
    "SH",
    "SL",
    "LTDA",
    "LTD",
    "INC",
    "LLC",
    "GMBH",
)

# Accented uppercase letters and their ASCII equivalents.
ACCENTED = "ÁÀÂÄÃÉÈÊËÍÌÎÏÓÒÔÖÕÚÙÛÜÑÇ"
UNACCENTED = "AAAAAEEEEIIIIOOOOOUUUUNC"

# Match methods in order of preference.
MATCH_METHODS = ("legal_form", "typo", "shortened")

# Shorter names produce too many false positives in single-edit and prefix matching.
MIN_FUZZY_LENGTH = 8


def resolve_supplier_identities(
    terms: DataFrame, other_sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per source table and spelling, with its resolved supplier and match method.

    ``other_sources`` maps table names in ``SOURCE_PRIORITY`` to tables with a ``supplier`` column.
    ``identity`` is the supplier's canonical spelling and ``supplier_id`` its id in the terms table,
    if any. ``method`` is one of ``MATCH_METHODS``, 'same_name', or 'ambiguous' for a name that
    matches several known suppliers and is left unlinked. Blank names and placeholders are dropped.
    """
    spellings = materialize(_extract_spellings(terms, other_sources))
    names = materialize(_rank_names(spellings))
    links = materialize(_find_best_matches(names))
    roots = traverse_ancestors(links.filter("ancestor is not null"), "name")[-1]
    identities = names.selectExpr("name as root", "label as identity", "supplier_id")
    return (
        spellings.drop("supplier_id")
        .join(links.select("name", "method"), "name", "left")
        .join(roots.select("name", "ancestor"), "name", "left")
        .withColumn("root", ifnull("ancestor", "name"))
        .join(identities, "root")
        .fillna("same_name", ["method"])
        .select("source", "spelling", "row_count", "identity", "supplier_id", "method")
    )


def _normalize_spelling(column: str) -> Column:
    """Uppercase a spelling, strip accents and punctuation, and collapse whitespace."""
    unaccented = translate(upper(column), ACCENTED + ".'’", UNACCENTED)
    return trim(regexp_replace(unaccented, r"[^\p{L}\p{N}]+", " "))


def _extract_spellings(
    terms: DataFrame, other_sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each table's spellings, their normalized ``name`` and ``words`` minus any legal form."""
    supplier_terms = terms.withColumns(
        {"supplier": col("supplier_name"), "id": id_stem("supplier_id")}
    )
    tables = {TERMS_TABLE: supplier_terms.select("supplier", "id", "row_id")}
    tables.update(
        {source: table.select("supplier") for source, table in other_sources.items()}
    )
    mentions = stack(
        table.withColumns(
            {"source": lit(source), "trust": lit(SOURCE_PRIORITY[source])}
        )
        for source, table in tables.items()
    )
    spelling_counts = mentions.groupBy(
        "source", "trust", col("supplier").alias("spelling")
    ).agg(
        count("*").alias("row_count"),
        expr("max_by(id, if(id is null, null, row_id)) as supplier_id"),
    )
    legal_form_pattern = f" ({'|'.join(LEGAL_FORMS)})$"
    normalized = spelling_counts.withColumn("full", _normalize_spelling("spelling"))
    return (
        normalized.filter(~col("full").isin("", ALL, NO_SUPPLIER))
        .withColumn("words", split(regexp_replace("full", legal_form_pattern, ""), " "))
        .withColumn("name", translate("full", " ", ""))
    )


def _rank_names(spellings: DataFrame) -> DataFrame:
    """Return one row per name with its preferred spelling and a unique sort key, ``standing``."""
    priority = struct("trust", "row_count", "spelling")
    names = spellings.groupBy("name").agg(
        max_by(stripped("spelling"), priority).alias("label"),
        max_by("words", priority).alias("words"),
        max_by("supplier_id", when(isnotnull("supplier_id"), priority)).alias(
            "supplier_id"
        ),
        F.max("trust").alias("trust"),
        F.sum("row_count").alias("row_count"),
    )
    sort_key = expr("struct(trust, core != name as has_form, row_count, name)")
    return names.withColumn("core", array_join("words", "")).withColumn(
        "standing", sort_key
    )


def _find_best_matches(names: DataFrame) -> DataFrame:
    """Match names not in the terms table, returning ``method`` and, if unambiguous, ``ancestor``."""
    join_keys = ["text", "rank"]
    query_signatures = materialize(
        _build_query_signatures(
            names.filter(col("trust") < SOURCE_PRIORITY[TERMS_TABLE])
        )
    )
    index_signatures = _build_index_signatures(names).join(
        query_signatures, join_keys, "left_semi"
    )
    candidates = index_signatures.groupBy(join_keys).agg(
        F.max("standing").alias("best"),
        expr("min(if(trust > 0, standing, null)) as least_kept"),
    )
    matches = (
        skew_aware_join(query_signatures, candidates, join_keys, "inner")
        .filter("best > standing")
        .groupBy("name", "rank")
        .agg(
            F.max("best").alias("best"),
            expr("min(if(least_kept > standing, least_kept, best)) as rival"),
        )
    )
    best_matches = matches.groupBy("name").agg(
        expr("min(struct(rank, best, rival)) as match")
    )
    is_unambiguous = expr("match.best = match.rival or match.rival.trust = 0")
    method = when(is_unambiguous, get(lit([*MATCH_METHODS]), "match.rank")).otherwise(
        "ambiguous"
    )
    return best_matches.select(
        "name",
        when(is_unambiguous, col("match.best.name")).alias("ancestor"),
        method.alias("method"),
    )


def _build_index_signatures(names: DataFrame) -> DataFrame:
    """Build the signatures under which each name is indexed as a match candidate."""
    typo_variants = array_union(_typo_signatures("name"), _typo_signatures("core"))
    prefixes = expr("transform(words, (word, n) -> array_join(slice(words, 1, n), ''))")
    return _build_signatures(
        names, expr("array(core || ' ' || standing.has_form)"), typo_variants, prefixes
    )


def _build_query_signatures(names: DataFrame) -> DataFrame:
    """Build each name's lookup signatures. Buyer-maintained names are not treated as misspellings."""
    allow_fuzzy_match = (col("trust") == 0) & (length("core") >= MIN_FUZZY_LENGTH)
    return _build_signatures(
        names,
        expr("array(core || ' ' || (not standing.has_form))"),
        when(allow_fuzzy_match, _typo_signatures("name")),
        when(allow_fuzzy_match, array("name")),
    )


def _typo_signatures(column: str) -> Column:
    """Return signatures that overlap when one character is inserted, deleted, replaced or moved."""
    return array_append(single_char_deletions(column), col(column))


def _build_signatures(names: DataFrame, *signatures_by_method: Column) -> DataFrame:
    """Explode to one row per name and signature ``text``, with the method's index in ``rank``."""
    by_method = posexplode(array(*signatures_by_method)).alias("rank", "texts")
    ranked = spread(names, F.hash("name")).select(
        "name", "trust", "standing", by_method
    )
    return (
        ranked.withColumn("text", explode("texts")).filter("text != ''").drop("texts")
    )


def find_unmatched_invoices(
    invoices: DataFrame, orders: DataFrame, identities: DataFrame
) -> DataFrame:
    """Return the invoices that receipt detection cannot match to an open order by supplier name.

    ``open_orders`` counts the same supplier's open orders under other spellings. The oldest of
    these, ``oldest_order_id``, is the most likely match for the delivery.
    """

    def build_identity_lookup(source: str) -> DataFrame:
        spellings = identities.filter(col("source") == source)
        by_key = spellings.groupBy(text_key("spelling").alias("supplier_key"))
        return by_key.agg(F.min("identity").alias("identity"))

    key_columns = {"supplier_key": text_key("supplier")}
    open_orders = (
        get_latest_order_headers(orders).filter(is_open()).withColumns(key_columns)
    )
    by_identity = skew_aware_join(
        open_orders, build_identity_lookup("purchase_orders"), "supplier_key"
    ).groupBy("identity")
    candidates = by_identity.agg(
        count("*").alias("open_orders"),
        expr("min(struct(order_date, order_id)).order_id as oldest_order_id"),
    )
    open_supplier_keys = open_orders.select("supplier_key").distinct()
    unmatched = skew_aware_join(
        invoices.withColumns(key_columns),
        open_supplier_keys,
        "supplier_key",
        "left_anti",
    )
    with_identity = skew_aware_join(
        unmatched, build_identity_lookup("invoice_exports"), "supplier_key"
    )
    return skew_aware_join(with_identity, candidates, "identity").selectExpr(
        "invoice_number",
        "supplier",
        "identity",
        "ifnull(open_orders, 0) as open_orders",
        "oldest_order_id",
    )
