"""Filter, sort, price and export the purchase plan for buyers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc_nulls_last,
    expr,
    struct,
    to_json,
)

from sparestock.config import ALL
from sparestock.functions.numbers import clip_at_zero, null_to_zero, total
from sparestock.operators.keys import with_sku_key
from sparestock.operators.replenishment import CRITICAL, PLAN_COLUMNS, STATUSES
from sparestock.operators.skew import with_row_number

JSON_OPTIONS = {"ignoreNullFields": "false", "timeZone": "UTC"}


def filter_by_supplier(plan: DataFrame, supplier: str) -> DataFrame:
    """Return the rows that match the supplier exactly, or all rows for 'TODOS'."""
    return plan if supplier == ALL else plan.filter(col("supplier") == supplier)


def catalog_by_supplier(plan: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Add a ``position`` row number ordered by supplier, then by descending urgency."""
    return with_row_number(
        plan, "position", ["supplier", *_urgency_sort_order()], max_rows=max_rows
    )


def catalog_by_urgency(plan: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Add a ``position`` row number ordered by descending urgency across all suppliers."""
    return with_row_number(plan, "position", _urgency_sort_order(), max_rows=max_rows)


def _urgency_sort_order() -> list[Column | str]:
    return ["priority", desc_nulls_last("units_to_order"), "sku"]


def with_on_order(plan: DataFrame, on_order: DataFrame) -> DataFrame:
    """Join the ``on_order_units``. They are informational and do not reduce the suggested order."""
    return with_sku_key(plan).join(on_order, "sku_key", "left").fillna(0, ["on_order"])


def with_json_document(plan: DataFrame) -> DataFrame:
    """Add ``document``: all columns of the published plan as one JSON object, nulls included."""
    return plan.withColumn("document", to_json(struct(*PLAN_COLUMNS), JSON_OPTIONS))


def supplier_sku_counts(plan: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Count planned products per supplier and add a row number ordered by supplier name."""
    counts = plan.groupBy("supplier").agg(count("*").alias("total_skus"))
    return with_row_number(counts, "position", ["supplier"], max_rows=max_rows)


def supplier_purchase_budget(catalog: DataFrame) -> DataFrame:
    """Aggregate required units and cost per supplier, net of units already on order."""
    net_requirement = clip_at_zero(
        null_to_zero("units_to_order") - clip_at_zero("on_order")
    )
    return (
        catalog.withColumn("need", net_requirement)
        .groupBy("supplier")
        .agg(
            count("*").alias("skus"),
            count_if(col("status") == STATUSES[CRITICAL]).alias("critical_skus"),
            expr("count_if(need > 0) as skus_to_buy"),
            total("units_to_order").alias("suggested_units"),
            F.sum("need").alias("needed_units"),
            expr("sum(need * net_cost) as needed_value"),
        )
    )
