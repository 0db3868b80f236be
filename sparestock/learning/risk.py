"""Logistic regression model of one-week stockout probability for in-stock SKUs.

Historical snapshots with a complete one-week label window serve as training examples.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, explode, inline, lit, struct

from sparestock.functions.dates import in_period
from sparestock.functions.numbers import null_to_zero, settled, total
from sparestock.operators.keys import with_sku_key
from sparestock.operators.staging import firm_sales
from sparestock.sources.scratch import materialize

HORIZON_DAYS = 7
LOOKBACK_DAYS = 14

# Default number of days of snapshots used for training.
TRAINING_DAYS = 28

FEATURES = {
    "stock_level": "log1p(stock)",
    "quarter_level": "log1p(units_90d)",
    "year_level": "log1p(units_365d)",
    "pressure": f"log1p(units_90d / 90 * {HORIZON_DAYS} / stock)",
    "lately_out": "1 - stocked_days / snapshot_days",
    "in_one_place": "double(places <= 1)",
}


def stockout_risk(
    snapshots: DataFrame,
    sales: DataFrame,
    dates: Sequence[date],
    origin: date,
    training_days: int = TRAINING_DAYS,
) -> DataFrame:
    """Predict stockout ``risk`` for each SKU in stock on ``origin``, using data as of that morning.

    The model is trained on the latest ``training_days`` days of snapshots whose label window ended
    by ``origin``. ``ran_out`` is the outcome observed in any snapshots of the following week.
    """
    train_dates = [
        day for day in dates if 0 <= (origin - day).days - HORIZON_DAYS < training_days
    ]
    origins = [*train_dates, origin]
    examples = materialize(
        _build_stock_features(snapshots, dates, origins)
        .join(_build_sales_features(sales, origins), ["sku_key", "origin"], "left")
        .fillna(0.0, ["units_90d", "units_365d"])
        .withColumns({name: F.expr(expr) for name, expr in FEATURES.items()})
    )
    assembler = VectorAssembler(inputCols=[*FEATURES], outputCol="features")
    train_df = _add_pseudo_examples(examples.filter(col("origin") < origin))
    estimator = LogisticRegression(regParam=1 / train_df.count(), maxIter=25, tol=1e-4)
    model = estimator.fit(assembler.transform(train_df))
    scored = model.transform(
        assembler.transform(examples.filter(col("origin") == origin))
    )
    risk = vector_to_array("probability")[1].alias("risk")
    return scored.select("sku_key", "stock", risk, "ran_out")


def _add_pseudo_examples(examples: DataFrame) -> DataFrame:
    """Add one pseudo-example per class at the feature means, so predicted risk is never 0 or 1."""
    feature_means = examples.select(
        *(null_to_zero(avg(name)).alias(name) for name in FEATURES)
    )
    pseudo_examples = feature_means.withColumn("label", explode(lit([0, 1])))
    return examples.selectExpr(*FEATURES, "int(ran_out) as label").unionByName(
        pseudo_examples
    )


def _build_stock_features(
    snapshots: DataFrame, dates: Sequence[date], origins: list[date]
) -> DataFrame:
    """Compute stock level, recent availability and the stockout label per origin and in-stock SKU.

    A SKU without positive stock in a snapshot is treated as out of stock, so stockouts are detected
    by comparing the count of in-stock days with the count of snapshot dates.
    """
    start = min(origins) - timedelta(days=LOOKBACK_DAYS)
    end = max(origins) + timedelta(days=HORIZON_DAYS)
    stock_levels = (
        with_sku_key(snapshots.filter(col("snapshot_date").between(start, end)))
        .groupBy("sku_key", "snapshot_date")
        .agg(
            total("available").alias("stock"),
            F.expr("count_if(available > 0) as places"),
        )
        .filter(settled("stock") > 0)
    )
    aggs = [_aggregate_stock_for_origin(dates, origin) for origin in origins]
    return _aggregate_per_origin(stock_levels, aggs).filter("stock is not null")


def _aggregate_stock_for_origin(dates: Sequence[date], origin: date) -> Column:
    """Aggregate a SKU's in-stock days into a struct of features and the label for one origin."""
    day_offset = f"datediff(snapshot_date, date '{origin}')"
    future_in_stock_days = F.expr(
        f"count_if({day_offset} between 1 and {HORIZON_DAYS})"
    )
    return struct(
        lit(origin).alias("origin"),
        F.expr(f"max(if({day_offset} = 0, stock, null)) as stock"),
        F.expr(f"max(if({day_offset} = 0, places, null)) as places"),
        F.expr(
            f"count_if({day_offset} between -{LOOKBACK_DAYS} and 0) as stocked_days"
        ),
        _count_days_in_window(dates, origin, -LOOKBACK_DAYS, 0).alias("snapshot_days"),
        (
            future_in_stock_days < _count_days_in_window(dates, origin, 1, HORIZON_DAYS)
        ).alias("ran_out"),
    )


def _count_days_in_window(
    dates: Sequence[date], origin: date, min_offset: int, max_offset: int
) -> Column:
    return lit(sum(min_offset <= (day - origin).days <= max_offset for day in dates))


def _build_sales_features(sales: DataFrame, origins: list[date]) -> DataFrame:
    """Sum confirmed sales units per SKU over the 90 and 365 days before each origin."""
    history = sales.filter(
        in_period("sale_date", min(origins) - timedelta(days=365), max(origins))
    )

    def sum_units(origin: date, days: int) -> Column:
        period = in_period("sale_date", origin - timedelta(days=days), origin)
        return total("quantity", period).alias(f"units_{days}d")

    aggs = [
        struct(lit(o).alias("origin"), sum_units(o, 90), sum_units(o, 365))
        for o in origins
    ]
    return _aggregate_per_origin(firm_sales(history), aggs)


def _aggregate_per_origin(df: DataFrame, aggs: list[Column]) -> DataFrame:
    """Aggregate by SKU for all origins in a single pass, then explode to one row per origin."""
    by_sku = df.groupBy("sku_key").agg(array(*aggs).alias("views"))
    return by_sku.select("sku_key", inline("views"))
