"""Transform the ERP's paginated stock responses into daily snapshots."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    expr,
    ifnull,
    isnull,
    lit,
    min_by,
    struct,
    unix_micros,
    upper,
    when,
)

from sparestock.config import WAREHOUSES
from sparestock.functions.dates import utc_date
from sparestock.functions.numbers import parse_number
from sparestock.functions.text import null_to_empty, stripped
from sparestock.operators.skew import skew_aware_join
from sparestock.sources import erp

QUANTITY_COLUMNS = ["on_hand", "reserved", "available"]
STOCK_KEY = ["account", "warehouse_id", "sku"]
DOWNLOAD_KEY = ["account", "warehouse_id", "synced_at"]

# Validation verdicts for a page or an item.
UNREADABLE_PAGE = "unreadable_pages"
EMPTY_PAGE = "empty_pages"
NON_NUMERIC = "non_numeric_items"
ALL_ZERO = "zero_items"
USABLE = "usable_items"


def stock_items(responses: DataFrame) -> DataFrame:
    """Explode stock pages into items with a ``verdict``. A page without items yields one row."""
    raw_items = erp.read_stock_pages(responses).selectExpr(
        "account",
        "try_cast(request_id as bigint) as warehouse_id",
        "run_at as synced_at",
        "response_id",
        "doc is null as is_unreadable",
        "posexplode_outer(doc.Items) as (position, item)",
    )
    items = raw_items.withColumns(
        {
            "sku": null_to_empty(stripped("item.Codigo")),
            "on_hand": _parse_quantity("item.StockActual"),
            "reserved": _parse_quantity("item.StockReservado"),
            "available": _parse_quantity("item.StockConReservas"),
        }
    )
    verdict = (
        when(col("is_unreadable"), UNREADABLE_PAGE)
        .when(isnull("position"), EMPTY_PAGE)
        .when(
            expr("on_hand is null or reserved is null or available is null"),
            NON_NUMERIC,
        )
        .when(expr("on_hand = 0 and reserved = 0"), ALL_ZERO)
        .otherwise(USABLE)
    )
    return items.withColumn("verdict", verdict).drop("item", "is_unreadable")


def _parse_quantity(field: str) -> Column:
    """Parse a quantity, returning 0 if it is missing and null if it is non-numeric."""
    return when(isnull(field), 0.0).otherwise(parse_number(field))


def filter_enabled_warehouses(
    items: DataFrame, overrides: Mapping[str, Mapping] | None = None
) -> DataFrame:
    """Filter to enabled warehouses and add the warehouse name as ``warehouse``.

    ``overrides`` holds an id-to-name mapping for each account that does not use ``WAREHOUSES``.
    """

    def to_map_column(warehouses: Mapping) -> Column:
        literals = [
            lit(str(value)) for value in chain.from_iterable(warehouses.items())
        ]
        return create_map(literals).cast("map<bigint, string>")

    lookup = to_map_column(WAREHOUSES)
    if overrides:
        entries = [
            (lit(account), to_map_column(names)) for account, names in overrides.items()
        ]
        lookup = ifnull(
            create_map(*chain.from_iterable(entries))[col("account")], lookup
        )
    with_warehouse = items.withColumn("warehouse", lookup[col("warehouse_id")])
    return with_warehouse.filter("warehouse is not null")


def count_verdicts(items: DataFrame) -> DataFrame:
    """Count the rows per verdict in each download of a warehouse's stock."""
    return items.groupBy(*DOWNLOAD_KEY, "verdict").count()


def build_daily_snapshots(items: DataFrame, verdict_counts: DataFrame) -> DataFrame:
    """Build ``stock_snapshots`` rows from the latest run with a readable page per warehouse and day.

    Pages overlap when stock changes during a download, so only a SKU's first item is kept.
    Materialize the output of ``count_verdicts`` before passing it, so that Spark knows it is small
    and can join without shuffling the items.
    """
    snapshot_date = utc_date("synced_at").alias("snapshot_date")
    readable = verdict_counts.filter(col("verdict") != UNREADABLE_PAGE)
    latest_runs = readable.groupBy(snapshot_date, "account", "warehouse_id").agg(
        F.max("synced_at").alias("synced_at")
    )
    deduplicated = (
        skew_aware_join(
            items.filter(col("verdict") == USABLE),
            latest_runs,
            DOWNLOAD_KEY,
            "left_semi",
        )
        .groupBy(upper("sku"), *DOWNLOAD_KEY, "warehouse")
        .agg(
            F.min(struct("response_id", "position", "sku", *QUANTITY_COLUMNS)).alias(
                "item"
            )
        )
    )
    return deduplicated.select(
        snapshot_date, "synced_at", "account", "warehouse_id", "warehouse", "item.*"
    ).drop("response_id", "position")


def last_known_stock(items: DataFrame) -> DataFrame:
    """Return the first usable item from the latest run that has one, per warehouse and SKU key.

    This is a single order-independent aggregation, so it also works on a streaming DataFrame.
    """
    sort_key = struct(-unix_micros("synced_at"), "response_id", "position")
    usable = items.filter(col("verdict") == USABLE).withColumn("sku", upper("sku"))
    latest = usable.groupBy("sku", "account", "warehouse_id").agg(
        min_by(struct(*QUANTITY_COLUMNS, "synced_at"), sort_key).alias("item")
    )
    return latest.select(*STOCK_KEY, "item.*")
