"""Jobs that build the planning models, individually or all together."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sparestock.config import DEFAULT_AS_OF
from sparestock.operators.keys import stack
from sparestock.parallel import run_concurrently
from sparestock.plans.models import (
    INTERMEDIATE,
    LAYERS,
    MARTS,
    STAGING,
    Models,
    build_date_mark,
)
from sparestock.sources.store import Change


def purchase_plan(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    run_at: datetime | None = None,
) -> DataFrame:
    """Rebuild the purchase plan mart: order quantity and urgency for every active product."""
    return _rebuild_mart(
        Models.open(spark, data_dir, store_dir, as_of, run_at), "purchase_plan"
    )


def stock_traffic_light(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    run_at: datetime | None = None,
) -> DataFrame:
    """Rebuild the traffic light mart: non-seasonal reorder point and status per stocked SKU."""
    models = Models.open(spark, data_dir, store_dir, as_of, run_at)
    return _rebuild_mart(models, "stock_traffic_light")


def _rebuild_mart(models: Models, name: str) -> DataFrame:
    with models.store.change(name) as change:
        return _write_mart(change, models, name)


def _write_mart(change: Change, models: Models, name: str) -> DataFrame:
    change.marks[build_date_mark(name)] = models.as_of.isoformat()
    return change.replace(name, models.published(name))


def build_models(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    run_at: datetime | None = None,
) -> DataFrame:
    """Publish all fifteen models and return the row count of each."""
    publish_models(Models.open(spark, data_dir, store_dir, as_of, run_at))
    return stack(
        spark.table(name).selectExpr(
            f"'{name}' as model",
            f"'{layer}' as layer",
            f"'{'table' if name in MARTS else 'view'}' as published_as",
            "count(*) as row_count",
        )
        for layer, names in LAYERS.items()
        for name in names
    )


def publish_models(models: Models) -> None:
    """Overwrite both marts in the store and register every model as a temporary view.

    The sales lines are scanned once to build ``sales_totals``, which the models share. Any error
    aborts the build, so no model is built on a failed input, and nothing is published until both
    marts are written.
    """
    store = models.store
    with store.change("build_models") as change:
        totals = change.replace("sales_totals", models.sales_totals)
        models = Models(store, models.as_of, models.run_at, totals).on_snapshot(
            models.snapshot
        )
        model_dfs = {name: models.published(name) for name in [*STAGING, *INTERMEDIATE]}
        write_tasks = [partial(_write_mart, change, models, name) for name in MARTS]
        model_dfs.update(zip(MARTS, run_concurrently(store.spark, *write_tasks)))
    for name, df in model_dfs.items():
        df.createOrReplaceTempView(name)


def clean_sales(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return sales lines with a date, a SKU and a positive quantity."""
    return Models.open(spark, data_dir, store_dir).published("clean_sales")


def clean_stock(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return rows of the current snapshot that have a SKU and available units."""
    return Models.open(spark, data_dir, store_dir, as_of).published("clean_stock")


def clean_returns(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return credit note lines with a date, a SKU and a positive quantity."""
    return Models.open(spark, data_dir, store_dir).published("clean_returns")


def sales_by_sku(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return lifetime sales and average daily demand per SKU, excluding quotations."""
    return Models.open(spark, data_dir, store_dir).published("sales_by_sku")


def stock_by_sku(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return sellable stock per SKU. Negative warehouse balances do not reduce the total."""
    return Models.open(spark, data_dir, store_dir, as_of).published("stock_by_sku")


def bundle_demand(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the units of each component sold in bundles over the last 90 days."""
    return Models.open(spark, data_dir, store_dir, as_of).published("bundle_demand")


def recent_demand(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return units sold and daily demand per SKU over the last 90 days, including bundle sales."""
    return Models.open(spark, data_dir, store_dir, as_of).published("recent_demand")


def monthly_sales(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return units sold per SKU and calendar month over the last 24 months."""
    return Models.open(spark, data_dir, store_dir, as_of).published("monthly_sales")


def monthly_baseline(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return each SKU's seasonality baseline: average monthly sales since January of last year."""
    return Models.open(spark, data_dir, store_dir, as_of).published("monthly_baseline")


def seasonal_index(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return each SKU's latest sales for each calendar month, relative to its monthly baseline."""
    return Models.open(spark, data_dir, store_dir, as_of).published("seasonal_index")


def peak_month(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return each SKU's best-selling month of the previous calendar year."""
    return Models.open(spark, data_dir, store_dir, as_of).published("peak_month")


def planning_base(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return every active product with its stock, recent demand and supplier terms."""
    return Models.open(spark, data_dir, store_dir, as_of).published("planning_base")


def horizon_seasonality(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return each product's mean seasonal index over the months a new order must cover."""
    return Models.open(spark, data_dir, store_dir, as_of).published(
        "horizon_seasonality"
    )
