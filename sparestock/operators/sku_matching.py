"""Fuzzy matching of mistyped SKUs against the product master."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from sparestock.functions.numbers import total
from sparestock.functions.text import single_char_deletions
from sparestock.operators.keys import with_sku_key
from sparestock.parallel import spread
from sparestock.sources.scratch import materialize

# Signature edit codes for deletion and insertion. Codes from 0 up are substitution positions.
CHARACTER_MISSING, CHARACTER_TOO_MANY = -1, -2


def match_orphan_skus(sales: DataFrame, products: DataFrame) -> DataFrame:
    """For each sold SKU not in the master, count matches at edit distance 1 and suggest the first.

    Two SKUs are one edit apart if and only if deleting a character from one, or the same position
    from both, makes them equal. Joining on these deletion signatures avoids pairwise comparison.
    Master SKUs are counted per signature before the join. Each shares at most one signature with a
    given orphan, so the counts can be summed without generating candidate pairs.
    """
    master_skus = (
        with_sku_key(products).filter("sku_key != ''").select("sku_key").distinct()
    )
    sold_skus = with_sku_key(sales).groupBy("sku_key").agg(count("*").alias("lines"))
    # Avoid an anti join: the optimizer may push it below the aggregation, onto every sales line.
    flagged = sold_skus.join(
        master_skus.withColumn("is_known", lit(True)), "sku_key", "left"
    )
    orphan_skus = flagged.filter("is_known is null and sku_key != ''").drop("is_known")
    signature_cols = ["rest", "edit"]
    probes = materialize(
        _build_signatures(orphan_skus, CHARACTER_TOO_MANY, CHARACTER_MISSING)
    )
    signature_index = (
        _build_signatures(master_skus, CHARACTER_MISSING, CHARACTER_TOO_MANY)
        .join(probes, signature_cols, "left_semi")
        .groupBy(signature_cols)
        .agg(count("*").alias("candidates"), F.min("sku_key").alias("suggested_sku"))
    )
    by_sku = probes.join(signature_index, signature_cols, "left").groupBy(
        "sku_key", "lines"
    )
    return by_sku.agg(
        total("candidates").alias("candidates"),
        F.min("suggested_sku").alias("suggested_sku"),
    )


def _build_signatures(
    skus: DataFrame, edit_if_longer: int, edit_if_shorter: int
) -> DataFrame:
    """Explode each SKU into signatures for matching equal-length, shorter and longer SKUs."""
    partitioned = spread(skus, F.hash("sku_key"))
    return partitioned.withColumn(
        "shortened", single_char_deletions("sku_key")
    ).selectExpr(
        *skus.columns,
        f"""inline(concat(
            transform(shortened, (rest, edit) -> struct(edit, rest)),
            transform(array_distinct(shortened), rest -> struct({edit_if_longer} as edit, rest)),
            array(struct({edit_if_shorter} as edit, sku_key as rest))))""",
    )
