"""Jobs that analyze demand patterns and backtest the purchase plan."""

from bisect import bisect_left
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sparestock.config import DEFAULT_AS_OF
from sparestock.functions.dates import MIN_DATE, month_start
from sparestock.operators import demand_patterns, hindsight, policy_replay
from sparestock.operators.keys import drop_sku_key
from sparestock.operators.stock import list_snapshot_dates
from sparestock.plans.models import Models
from sparestock.sources.store import Parts, Store


def rolling_demand(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return daily demand per SKU with rolling 7, 30 and 90 day totals over the full history."""
    sales = Store(spark, data_dir, store_dir).read("raw_sales")
    return drop_sku_key(demand_patterns.rolling_demand(sales))


def abc_xyz_classes(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Classify all SKUs by revenue share (ABC) and demand variability (XYZ)."""
    models = Models.open(spark, data_dir, store_dir, as_of)
    return drop_sku_key(
        demand_patterns.abc_xyz_classes(models.sales, models.products, as_of)
    )


def safety_stock_levels(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Compare each product's required safety stock with its supplier's configured safety days."""
    models = Models.open(spark, data_dir, store_dir, as_of)
    return demand_patterns.calculate_safety_stock(
        models.sales, models.planned_products, as_of
    )


def demand_spikes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Detect days with one-off bulk sales that would inflate a SKU's demand rate."""
    sales = Store(spark, data_dir, store_dir).read("raw_sales")
    return drop_sku_key(demand_patterns.detect_demand_spikes(sales))


def intermittent_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Forecast daily demand using a method suited to slow-moving spare parts."""
    sales = Store(spark, data_dir, store_dir).read("raw_sales")
    return drop_sku_key(demand_patterns.forecast_intermittent_demand(sales, as_of))


def projection_backtest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    months: int = 6,
) -> DataFrame:
    """Backtest seasonal projections against the 90-day baseline per SKU and recent full month."""
    sales = Store(spark, data_dir, store_dir).read("raw_sales")
    cutoffs = [month_start(as_of, offset) for offset in range(-months, 0)]
    return drop_sku_key(hindsight.backtest_projections(sales, cutoffs))


def plan_history_backfill(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    first_date: date = MIN_DATE,
    last_date: date = date.max,
) -> DataFrame:
    """Backfill the purchase plan for past snapshot dates to track status changes.

    Only the ``plan_history`` partitions for the backfilled dates are overwritten.
    """
    models = Models.open(spark, data_dir, store_dir)
    snapshots = models.store.read("stock_snapshots")
    bundles = models.store.read("bundles")
    snapshot_dates = list_snapshot_dates(snapshots, last_date)
    # Include the preceding snapshot date, which provides the previous status for the first date.
    plan_dates = snapshot_dates[max(bisect_left(snapshot_dates, first_date) - 1, 0) :]
    plans = hindsight.plan_history(
        models.planned_products, models.sales, bundles, snapshots, plan_dates
    )
    with models.store.change("plan_history_backfill") as change:
        plans_in_range = plans.filter(col("plan_date") >= first_date)
        return change.replace_parts("plan_history", plans_in_range, Parts("plan_date"))


def reorder_policy_replay(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Simulate the past year's lost sales and average stock under each product's reorder policy."""
    models = Models.open(spark, data_dir, store_dir, as_of)
    return policy_replay.simulate_reorder_policy(
        models.planned_products, models.sales, as_of
    )
