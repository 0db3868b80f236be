"""Machine learning jobs: demand forecasts, stockout risk, seasonal clusters and categories."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from sparestock.config import DEFAULT_AS_OF
from sparestock.functions.dates import month_start
from sparestock.learning import categories, clusters, forecast, lost_sales, risk
from sparestock.operators.keys import drop_sku_key
from sparestock.operators.master import planned_products
from sparestock.operators.stock import list_snapshot_dates
from sparestock.sources.store import Store

# Default to the latest period with known actuals, so that predictions can be evaluated.
LAST_WHOLE_MONTH = month_start(DEFAULT_AS_OF, -1)
DEFAULT_RISK_CUTOFF = DEFAULT_AS_OF - timedelta(days=risk.HORIZON_DAYS)


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    month: date = LAST_WHOLE_MONTH,
) -> DataFrame:
    """Forecast a month's units per SKU from prior sales, alongside the 90-day baseline."""
    store = Store(spark, data_dir, store_dir)
    sales = store.read("raw_sales")
    products = store.read("products")
    return drop_sku_key(forecast.demand_forecast(sales, products, month_start(month)))


def stockout_risk(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    origin: date = DEFAULT_RISK_CUTOFF,
    training_days: int = risk.TRAINING_DAYS,
) -> DataFrame:
    """Predict the next week's stockout probability for each SKU in stock on ``origin``."""
    store = Store(spark, data_dir, store_dir)
    snapshots = store.read("stock_snapshots")
    sales = store.read("raw_sales")
    snapshot_dates = list_snapshot_dates(snapshots)
    return drop_sku_key(
        risk.stockout_risk(snapshots, sales, snapshot_dates, origin, training_days)
    )


def seasonal_clusters(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Cluster SKUs by yearly demand pattern so that they can share a seasonal profile."""
    sales = Store(spark, data_dir, store_dir).read("raw_sales")
    return drop_sku_key(clusters.seasonal_clusters(sales, as_of))


def category_from_name(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Predict categories from product names to fill in missing values and audit existing ones."""
    return categories.predict_category_from_name(
        Store(spark, data_dir, store_dir).read("products")
    )


def stockout_corrected_demand(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Estimate demand corrected for stockouts, to avoid under-ordering products that sold out."""
    store = Store(spark, data_dir, store_dir)
    products = planned_products(store.read("products"))
    snapshots = store.read("stock_snapshots")
    return lost_sales.stockout_corrected_demand(
        products,
        store.read("raw_sales"),
        snapshots,
        list_snapshot_dates(snapshots),
        as_of,
    )
