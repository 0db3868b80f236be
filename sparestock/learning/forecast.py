"""One-month demand forecast per SKU.

Blends three baseline forecasts: last month, last quarter and last year, the latter two adjusted for
seasonality. The weights are fitted on preceding months by least absolute deviations (LAD).
LAD estimates the median, which for slow-moving SKUs is well below the mean.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from sparestock.config import DEMAND_DAYS
from sparestock.functions.dates import in_period, month_index, month_start
from sparestock.functions.numbers import clip_at_zero, total
from sparestock.operators.master import with_category
from sparestock.operators.skew import skew_aware_join
from sparestock.operators.staging import firm_sales
from sparestock.parallel import spread
from sparestock.sources.scratch import materialize

TRAINING_MONTHS = 6
IRLS_ITERATIONS = 4

# Regularization strength toward equal weights. A few hundred examples outweigh it.
RIDGE_PENALTY = 50.0

# Floor on absolute residuals, in units, so that a perfectly fitted row cannot dominate the weights.
MIN_RESIDUAL = 0.25

# Monthly averages as (measure, first lag, last lag). Lags are inclusive months before the target.
LAG_WINDOWS = {
    "units_year": ("units", 1, 12),
    "lines_month": ("lines", 1, 1),
    "lines_quarter": ("lines", 1, 3),
    "lines_year": ("lines", 1, 12),
    "season": ("lines", 12, 12),
    "wide_season": ("lines", 11, 13),
    "quarter_before_season": ("lines", 13, 15),
    "year_around_season": ("lines", 7, 18),
}

# Monthly sales lines at which an observed seasonal factor and its group prior have equal weight.
PRIOR_LINES = 30

FEATURES = ["from_month", "from_quarter", "from_year"]


def demand_forecast(sales: DataFrame, products: DataFrame, month: date) -> DataFrame:
    """Forecast units for the month starting on ``month``, for each SKU sold in the preceding year.

    Only earlier sales are used for training. ``actual_units`` and the ``flat_units`` baseline (a
    third of the last 90 days' units) are returned for comparison.
    """
    examples = materialize(
        _with_features(materialize(_build_sales_histories(sales, month)), products)
    )
    prediction = _fit_lad_regression(examples.filter("months_back > 0"))
    return examples.filter("months_back = 0").select(
        "sku_key",
        clip_at_zero(prediction).alias("forecast_units"),
        "actual_units",
        "flat_units",
    )


def _build_sales_histories(sales: DataFrame, month: date) -> DataFrame:
    """Build lagged sales averages per SKU and target month, ``months_back`` months before ``month``."""
    lookback = TRAINING_MONTHS + max(max_lag for _, _, max_lag in LAG_WINDOWS.values())
    history = sales.filter(
        in_period("sale_date", month_start(month, -lookback), month_start(month, 1))
    )
    age = month_index(lit(month)) - month_index("sale_date")
    is_recent = in_period("sale_date", month - timedelta(days=DEMAND_DAYS), month)
    monthly_sales = (
        firm_sales(history)
        .groupBy("sku_key", age.alias("age"))
        .agg(
            F.sum("quantity").alias("units"),
            count("*").alias("lines"),
            total("quantity", is_recent).alias("recent_units"),
        )
    )
    means = [
        F.expr(
            f"sum(if(age - months_back between {min_lag} and {max_lag}, {measure}, 0))"
            f" / {max_lag - min_lag + 1} as {name}"
        )
        for name, (measure, min_lag, max_lag) in {
            **LAG_WINDOWS,
            "actual_units": ("units", 0, 0),
        }.items()
    ]
    return (
        spread(monthly_sales, "sku_key")
        .withColumn("months_back", F.expr(f"explode(sequence(0, {TRAINING_MONTHS}))"))
        .groupBy("sku_key", "months_back")
        .agg(*means, F.expr("sum(recent_units) / 3 as flat_units"))
    )


def _with_features(histories: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the three baseline forecasts used as features.

    Each multiplies line counts by the SKU's average units per line, so that one bulk sale is not
    mistaken for a trend. A SKU's seasonal factor is shrunk toward its category's, which is in turn
    shrunk toward 1 (no seasonality).
    """
    df = with_category(histories, products)
    category_factors = df.groupBy("category", "months_back").agg(
        _smoothed_ratio("sum(season)", "sum(quarter_before_season)", "1").alias(
            "quarter_factor"
        ),
        _smoothed_ratio("sum(season)", "sum(year_around_season)", "1").alias(
            "year_factor"
        ),
    )
    units_per_line = F.expr("units_year / lines_year")
    quarter_factor = _smoothed_ratio(
        "season", "quarter_before_season", "quarter_factor"
    )
    year_factor = _smoothed_ratio("wide_season", "year_around_season", "year_factor")
    return skew_aware_join(
        df.filter("lines_year > 0"), category_factors, ["category", "months_back"]
    ).select(
        "sku_key",
        "months_back",
        "actual_units",
        "flat_units",
        (col("lines_month") * units_per_line).alias("from_month"),
        (col("lines_quarter") * units_per_line * quarter_factor).alias("from_quarter"),
        (col("units_year") * year_factor).alias("from_year"),
    )


def _smoothed_ratio(lines: str, base_lines: str, prior_ratio: str) -> Column:
    return F.expr(
        f"({lines} + {PRIOR_LINES} * {prior_ratio}) / ({base_lines} + {PRIOR_LINES})"
    )


def _fit_lad_regression(examples: DataFrame) -> Column:
    """Fit a LAD regression by iteratively reweighted least squares and return the prediction column.

    With less training data, the three baseline forecasts stay closer to equal weights.
    """
    prediction = sum(map(col, FEATURES)) / len(FEATURES)
    for _ in range(IRLS_ITERATIONS):
        residual = greatest(F.abs(prediction - col("actual_units")), lit(MIN_RESIDUAL))
        prediction = _fit_weighted_least_squares(
            examples.withColumn("weight", 1 / residual)
        )
    return prediction


def _fit_weighted_least_squares(examples: DataFrame) -> Column:
    """Fit a weighted ridge regression, computing its four normal equations in one aggregation."""
    terms = ["1", *FEATURES]
    cross_products = [
        f"weight * {a} * {b}" for a in terms for b in [*terms, "actual_units"]
    ]
    sums = examples.select(*(total(F.expr(expr)) for expr in cross_products)).first()
    equations = np.reshape(sums, (len(terms), -1))
    prior = np.array([0, *[1 / len(FEATURES)] * len(FEATURES)])
    coefs = np.linalg.solve(
        equations[:, :-1] + RIDGE_PENALTY * np.eye(len(terms)),
        equations[:, -1] + RIDGE_PENALTY * prior,
    )
    return F.expr(" + ".join(f"{coef}d * {term}" for coef, term in zip(coefs, terms)))
