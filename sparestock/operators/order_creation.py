"""Create purchase orders from the buyers' picks, one per supplier."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    date_add,
    expr,
    ifnull,
    lit,
    min_by,
    nullifzero,
    regexp_extract,
    regexp_replace,
    translate,
    upper,
)

from sparestock.config import (
    DEFAULT_ETA_DAYS,
    IN_TRANSIT,
    LINE_NAME_LENGTH,
    ORDER_PREFIX_LENGTH,
)
from sparestock.functions.numbers import null_to_zero
from sparestock.functions.text import empty_to_null
from sparestock.operators.keys import stack, with_sku_key
from sparestock.operators.orders import OrderBook
from sparestock.operators.skew import (
    skew_aware_join,
    with_row_number,
    with_running_totals,
)
from sparestock.sources.scratch import materialize


def filter_valid_picks(commands: DataFrame, products: DataFrame) -> DataFrame:
    """Return picks of planned products with a positive quantity. Commands must be deduplicated."""
    picks = with_sku_key(commands.filter("action = 'pick' and quantity > 0"))
    product_details = products.select(
        "sku_key", "sku", "product_name", "supplier", "lead_days", "net_cost"
    )
    return skew_aware_join(
        picks.select("command_id", "sku_key", "quantity"),
        product_details,
        "sku_key",
        "inner",
    )


def create_orders(
    picks: DataFrame, book: OrderBook, as_of: date, max_rows: int
) -> DataFrame:
    """Create one order header per supplier, with an ETA from the lead time of its first pick."""
    suppliers = picks.groupBy("supplier").agg(
        min_by("lead_days", "command_id").alias("lead_days"),
        F.sum("quantity").alias("total_units"),
    )
    eta_days = ifnull(nullifzero("lead_days"), lit(DEFAULT_ETA_DAYS))
    return with_order_ids(suppliers, book, as_of, max_rows).select(
        "order_id",
        "supplier",
        lit(as_of).alias("order_date"),
        date_add(lit(as_of), eta_days.cast("int")).alias("eta"),
        lit(IN_TRANSIT).alias("state"),
        "total_units",
        lit("").alias("notes"),
    )


def with_order_ids(
    suppliers: DataFrame, book: OrderBook, as_of: date, max_rows: int
) -> DataFrame:
    """Add an unused ``order_id`` like 'OC-20260715-ACME', or 'OC-20260715-ACME-2' if that is taken.

    The ids of one prefix are slots 1, 2, 3 and so on, and the prefix's n-th supplier gets the n-th
    free slot. That is slot n, moved up by one for each used slot with fewer than n free ones
    below it. Sorting suppliers and used slots into one list turns this into a running count.
    """
    date_prefix = f"OC-{as_of:%Y%m%d}-"
    alphanumeric_name = regexp_replace("supplier", r"[^\p{L}\p{N}]", "")
    prefixed = suppliers.withColumn(
        "prefix", upper(alphanumeric_name.substr(1, ORDER_PREFIX_LENGTH))
    )
    ranked_suppliers = with_row_number(
        prefixed, "nth_free", ["supplier"], ["prefix"], max_rows
    )
    used_slots = materialize(_get_used_id_slots(book, date_prefix))
    slot_count = used_slots.count()
    ranked_slots = with_row_number(
        used_slots, "nth_used", ["slot"], ["prefix"], slot_count
    )
    combined = stack(
        [
            ranked_suppliers.withColumn("is_used", lit(0)),
            ranked_slots.selectExpr(
                "prefix", "slot - nth_used as nth_free", "1 as is_used"
            ),
        ]
    )
    increments = {"skipped": col("is_used")}
    order_by = ["nth_free", "is_used"]
    cumulative = with_running_totals(
        combined, increments, order_by, ["prefix"], max_rows + slot_count
    )
    suffix = expr("if(nth_free + skipped = 1, '', '-' || (nth_free + skipped))")
    return cumulative.filter("is_used = 0").select(
        concat(lit(date_prefix), "prefix", suffix).alias("order_id"), *suppliers.columns
    )


def _get_used_id_slots(book: OrderBook, date_prefix: str) -> DataFrame:
    """Return the supplier prefix and slot of each order id with ``date_prefix`` in either table."""
    pattern = rf"\A{date_prefix}([^-]*)(?:-([2-9]|[1-9][0-9]{{1,17}}))?\z"
    order_id = col("order_id")
    ids = stack(table.select("order_id") for table in book)
    return (
        ids.filter(order_id.startswith(date_prefix) & order_id.rlike(pattern))
        .select(
            regexp_extract(order_id, pattern, 1).alias("prefix"),
            empty_to_null(regexp_extract(order_id, pattern, 2))
            .cast("long")
            .alias("slot"),
        )
        .fillna(1, ["slot"])
        .distinct()
    )


def create_order_lines(picks: DataFrame, headers: DataFrame) -> DataFrame:
    """Create one line per pick, using the product master's SKU and name without apostrophes."""
    return picks.join(headers.select("supplier", "order_id"), "supplier").select(
        "command_id",
        "order_id",
        translate("sku", "'", "").alias("sku"),
        translate("product_name", "'", "")
        .substr(1, LINE_NAME_LENGTH)
        .alias("product_name"),
        col("quantity").alias("ordered"),
        lit(0).cast("long").alias("received"),
        "net_cost",
    )


def with_next_ids(
    new_rows: DataFrame, table: DataFrame, id_column: str, order_by: str, max_rows: int
) -> DataFrame:
    """Assign new rows sequential ids after the maximum id in ``table``, and select its columns."""
    max_id = table.agg(null_to_zero(F.max(id_column))).scalar()
    numbered = with_row_number(new_rows, id_column, [order_by], max_rows=max_rows)
    return numbered.withColumn(id_column, col(id_column) + max_id).select(table.columns)
