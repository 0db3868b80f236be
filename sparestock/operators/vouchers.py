"""Transform ERP voucher responses into sales and return lines.

A voucher arrives in two parts: a ``header`` from the search pages and a ``detail`` with its items.
Either may be received more than once. Both are structs whose leading fields give the arrival
order, so the first or latest version is a plain ``min`` or ``max`` that Spark partially aggregates
before the shuffle. A single aggregation both deduplicates the parts and pairs them.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    count,
    count_if,
    expr,
    ifnull,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    upper,
    when,
)

from sparestock.config import VOID_STATES
from sparestock.functions.dates import utc_date, written_date
from sparestock.functions.numbers import parse_number_sql, settled, total
from sparestock.functions.text import (
    empty_to_null,
    null_to_empty,
    strip_whitespace_sql,
    text_key,
)
from sparestock.operators.keys import stack
from sparestock.operators.skew import skew_aware_join
from sparestock.sources import erp
from sparestock.sources.tables import create_small_df

VOUCHER_KEY = ["account", "voucher_id"]

# VOUCHER_KEY reordered for grouping and joins. A high-cardinality first column sorts much faster.
BY_VOUCHER = ["voucher_id", "account"]

SALE = "sale"
RETURN = "return"
VOID = "void"
OTHER = "other"
QUOTATION = "COT"

ITEMS_SCHEMA = "array<struct<code string, quantity string, name string>>"

# Maximum number of accounts for which a batch's per-account minimum voucher id is broadcast.
MAX_BROADCAST_ACCOUNTS = 10_000


def voucher_kind(voucher_type: str, state: str) -> Column:
    """Classify credit notes as returns, even if void, and quotations, tickets and invoices as sales."""
    type_code = text_key(voucher_type)
    type_prefix = type_code.substr(1, 2)
    return (
        when(type_prefix == "NC", RETURN)
        .when(text_key(state).isin(*VOID_STATES), VOID)
        .when(type_code.isin(QUOTATION, "TK") | type_prefix.isin("FC", "ND"), SALE)
        .otherwise(OTHER)
    )


def listings(responses: DataFrame) -> DataFrame:
    """Explode voucher pages to one row per entry. An empty page yields a row with a null id."""
    entries = erp.read_voucher_pages(responses).selectExpr(
        "account",
        "response_id",
        "run_at",
        "doc is null as is_unreadable",
        "posexplode_outer(doc.Items) as (position, entry)",
    )
    issued_at = ifnull(empty_to_null("entry.FechaEmision"), "entry.FechaAlta")
    header = struct(
        "response_id",
        "position",
        utc_date("run_at").alias("run_date"),
        written_date(issued_at).alias("voucher_date"),
        expr("entry.TipoFc as voucher_type"),
        expr("entry.Estado as state"),
        expr("entry.Numero as voucher_number"),
        expr("entry.Origen as origin"),
        voucher_kind("entry.TipoFc", "entry.Estado").alias("kind"),
    )
    return entries.select(
        "account",
        expr("try_cast(entry.Id as bigint) as voucher_id"),
        header.alias("header"),
        expr("bigint(position is not null) as listings"),
        expr("bigint(is_unreadable) as unreadable"),
    )


def parse_details(responses: DataFrame) -> DataFrame:
    """Parse each detail response into a row. ``detail`` is null if it is malformed or has no items."""
    detail = struct(
        "response_id",
        utc_date("run_at").alias("run_date"),
        expr("doc.TipoFc as voucher_type"),
        expr("doc.Origen as origin"),
        col("doc.Items").cast(ITEMS_SCHEMA).alias("items"),
    )
    return erp.read_voucher_details(responses).select(
        "account",
        expr("try_cast(request_id as bigint) as voucher_id"),
        when(size("doc.Items") > 0, detail).alias("detail"),
        expr("bigint(doc is null) as unreadable"),
    )


def union_headers_and_details(responses: DataFrame) -> DataFrame:
    """Union the parsed listings and details as input for ``assemble_vouchers``."""
    return stack([listings(responses), parse_details(responses)])


def assemble_vouchers(voucher_parts: DataFrame, latest: bool = False) -> DataFrame:
    """Deduplicate to one row per voucher with its first (or latest) header and valid detail.

    The output has the same columns as the input, so a stream can merge it with the next batch.
    Responses without a voucher id are counted in one row per account, with null header and detail.
    """
    agg_func = F.max if latest else F.min
    has_id = isnotnull("voucher_id")
    return voucher_parts.groupBy(BY_VOUCHER).agg(
        agg_func(when(has_id, col("header"))).alias("header"),
        agg_func(when(has_id, col("detail"))).alias("detail"),
        total("listings").alias("listings"),
        total("unreadable").alias("unreadable"),
    )


def extract_voucher_headers(responses: DataFrame) -> DataFrame:
    """Return each voucher's first header and whether its date is in the run's two-day window."""
    valid_listings = listings(responses).filter("voucher_id is not null")
    first_headers = valid_listings.groupBy(BY_VOUCHER).agg(
        F.min("header").alias("header"), count("*").alias("listings")
    )
    return first_headers.select(*VOUCHER_KEY, "header.*", "listings").selectExpr(
        *VOUCHER_KEY,
        "voucher_date",
        "voucher_type",
        "state",
        "voucher_number",
        "origin",
        "kind",
        "ifnull(datediff(run_date, voucher_date) in (0, 1), false) as in_window",
        "listings",
    )


def filter_headers_by_date(
    headers: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Filter the output of ``extract_voucher_headers`` to an inclusive date range."""
    if start_date:
        headers = headers.filter(col("voucher_date") >= start_date)
    return headers.filter(col("voucher_date") <= end_date) if end_date else headers


def filter_by_kind(vouchers: DataFrame, kind: str) -> DataFrame:
    """Return the vouchers whose header has the given kind, such as ``SALE`` or ``RETURN``."""
    return vouchers.filter(col("header.kind") == kind)


def complete(vouchers: DataFrame, kind: str) -> DataFrame:
    """Return the vouchers of the given kind that have a valid detail."""
    return filter_by_kind(vouchers, kind).filter("detail is not null")


def prune_history(history: DataFrame, vouchers: DataFrame) -> DataFrame:
    """Prune the history to the rows that could match the given vouchers.

    Voucher ids increase over time within an account, so rows below the batch's minimum id need not
    be shuffled, or even read. Pruning by date is unsafe because vouchers can be backdated.
    """
    min_ids = (
        vouchers.groupBy("account").agg(F.min("voucher_id").alias("lowest_id")).dropna()
    )
    lower_bounds = min_ids.orderBy("lowest_id").head(MAX_BROADCAST_ACCOUNTS + 1)
    recent_history = history.filter(
        col("voucher_id") >= (lower_bounds[0].lowest_id if lower_bounds else None)
    )
    if len(lower_bounds) > MAX_BROADCAST_ACCOUNTS:
        return recent_history
    account_bounds = create_small_df(
        history.sparkSession, lower_bounds, "account string, lowest_id bigint"
    )
    pruned = recent_history.join(broadcast(account_bounds), "account").filter(
        "voucher_id >= lowest_id"
    )
    return pruned.select(history.columns)


def filter_new_vouchers(vouchers: DataFrame, history: DataFrame) -> DataFrame:
    """Return the vouchers not yet in the history. ``vouchers`` must already be materialized."""
    existing_keys = prune_history(history, vouchers).select(VOUCHER_KEY).distinct()
    return vouchers.join(existing_keys, BY_VOUCHER, "left_anti")


def _items() -> Column:
    """Parse a detail's items, trimming ``sku`` and setting a non-numeric ``quantity`` to null."""
    return expr(f"""transform(detail.items, (item, place) -> struct(
            {strip_whitespace_sql("item.code")} as sku,
            place,
            {parse_number_sql("item.quantity")} as quantity,
            ifnull(item.name, '') as product_name))""")


def sales_lines(vouchers: DataFrame) -> DataFrame:
    """Build ``raw_sales`` rows, keeping the first valid item for each SKU in a voucher.

    A voucher's items arrive in one row, so they are deduplicated within the array without a shuffle.
    """
    valid_items = F.filter(
        _items(), lambda item: (item["sku"] != "") & (item["quantity"] > 0)
    )
    voucher_type = ifnull(empty_to_null("detail.voucher_type"), "header.voucher_type")
    sales = complete(vouchers, SALE).select(
        col("header.voucher_date").alias("sale_date"),
        *VOUCHER_KEY,
        null_to_empty("header.voucher_number").alias("voucher_number"),
        voucher_type.alias("voucher_type"),
        (upper(voucher_type) == QUOTATION).alias("is_quote"),
        null_to_empty(ifnull(empty_to_null("detail.origin"), "header.origin")).alias(
            "origin"
        ),
        sort_array(valid_items).alias("by_sku"),
    )
    dedup_sql = "filter(by_sku, (item, n) -> n = 0 or item.sku != by_sku[n - 1].sku)"
    return sales.selectExpr("*", f"inline({dedup_sql})").select(
        *sales.drop("by_sku").columns, "sku", "product_name", "quantity"
    )


def return_lines(vouchers: DataFrame) -> DataFrame:
    """Build ``raw_returns`` rows, one per credit note item, with absolute quantities."""
    items = complete(vouchers, RETURN).select(*VOUCHER_KEY, "header", inline(_items()))
    return items.filter("sku != '' and quantity != 0").select(
        col("header.voucher_date").alias("return_date"),
        *VOUCHER_KEY,
        text_key("header.voucher_type").alias("voucher_type"),
        "sku",
        F.abs("quantity").alias("quantity"),
    )


def summarize_load(vouchers: DataFrame, kind: str) -> DataFrame:
    """Return one row counting a batch's vouchers of the given kind and its skipped records."""
    matches_kind = col("header.kind") == kind
    is_non_numeric = f"text is not null and {parse_number_sql('text')} is null"
    invalid_quantities = expr(
        f"filter(detail.items.quantity, text -> {is_non_numeric})"
    )
    return vouchers.agg(
        count_if(matches_kind).alias("vouchers_found"),
        count_if(matches_kind & isnull("detail")).alias("vouchers_without_detail"),
        total("unreadable").alias("unreadable_bodies"),
        total(array_size(invalid_quantities), matches_kind).alias(
            "non_numeric_quantities"
        ),
    )


def build_orphan_report(
    lines: DataFrame, vouchers: DataFrame, products: DataFrame, detected_on: date | None
) -> DataFrame:
    """Report the SKUs on new sales lines that have no exact match in the product master.

    The product name and account come from the voucher that was listed first.
    """
    listing_order = vouchers.select(
        *VOUCHER_KEY, struct("header.response_id", "header.position").alias("listed")
    )
    orphan_lines = skew_aware_join(
        lines, products.select("sku").distinct(), "sku", "left_anti"
    )
    by_sku = orphan_lines.join(listing_order, BY_VOUCHER).groupBy("sku")
    sku_totals = by_sku.agg(
        min_by(struct("product_name", "account"), "listed").alias("first"),
        settled("sum(quantity)").try_cast("long").alias("units_sold"),
    )
    return sku_totals.select(
        lit(detected_on).cast("date").alias("detected_on"),
        "sku",
        "first.*",
        "units_sold",
    )
