"""Sales seasonality per SKU.

The baseline, the seasonal index and last year's peak are all derived from one profile row per SKU,
so the plan scans the history once and needs a single join for all three.

Where ``as_of`` accepts a column, add it to ``group_cols`` too to compute many dates in one pass.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    expr,
    least,
    lit,
    month,
    pmod,
    when,
    year,
)

from sparestock.config import HISTORY_MONTHS, HORIZON_MONTHS
from sparestock.functions.dates import in_period, month_index, shift_months
from sparestock.operators.keys import with_sku_key

# Last year's peak month: the earliest on a tie, or the first with lines if all quantities are null.
PEAK_EXPRS = [
    "coalesce(int(array_position(last_year, array_max(last_year))), first_month) as peak_month",
    "array_max(last_year) as peak_units",
]


def history_start(as_of: date) -> date:
    """Return the start date of the seasonality lookback window."""
    return shift_months(as_of, -HISTORY_MONTHS)


def monthly_sales(sales: DataFrame, as_of: date) -> DataFrame:
    """Sum units per SKU and calendar month from 24 months before ``as_of`` onward."""
    return aggregate_monthly_units(
        sales.filter(col("sale_date") >= history_start(as_of))
    )


def aggregate_monthly_units(sales: DataFrame) -> DataFrame:
    """Sum units per SKU and calendar month, including quotations and negative quantities."""
    month_cols = [
        year("sale_date").alias("sale_year"),
        month("sale_date").alias("sale_month"),
    ]
    return (
        with_sku_key(sales)
        .groupBy("sku_key", *month_cols)
        .agg(F.sum("quantity").alias("units"))
    )


def seasonal_profile(
    monthly: DataFrame,
    as_of: date | Column,
    group_cols: Sequence[str] = (),
    months_ahead: int = 12,
) -> DataFrame:
    """Aggregate ``monthly_sales`` into one profile row per SKU.

    ``baseline_units`` is the mean of the ``baseline_months`` with sales since January of last year.
    The arrays ``source_years`` and ``seasons`` hold, for the calendar month of ``as_of`` and those
    after it, the latest year with sales in that month and the corresponding units. ``peak_month``
    and ``peak_units`` describe last year's best-selling month.

    Partition the input by SKU first: monthly rows are far cheaper to shuffle than partial profiles.
    """
    as_of_col = lit(as_of)
    month_offsets = range(months_ahead)
    with_offsets = monthly.withColumns(
        {
            "years_ago": year(as_of_col) - col("sale_year"),
            "ahead": pmod(col("sale_month") - month(as_of_col), 12),
        }
    )
    profile = with_offsets.groupBy("sku_key", *group_cols).agg(
        expr("count(if(years_ago <= 1, units, null)) as baseline_months"),
        expr("avg(if(years_ago <= 1, units, null)) as baseline_units"),
        _aggregate_array(
            "source_years", "max(if(ahead = {}, sale_year, null))", month_offsets
        ),
        _aggregate_array(
            "seasons", "max_by(units, if(ahead = {}, sale_year, null))", month_offsets
        ),
        *_last_year_aggregates(),
    )
    return profile.selectExpr("* except (last_year, first_month)", *PEAK_EXPRS)


def _last_year_aggregates() -> list[Column]:
    """Return the aggregate expressions that ``PEAK_EXPRS`` depends on."""
    units_template = "sum(if(sale_month = {} and years_ago = 1, units, null))"
    return [
        _aggregate_array("last_year", units_template, range(1, 13)),
        expr("min(if(years_ago = 1, sale_month, null)) as first_month"),
    ]


def _aggregate_array(alias: str, agg_template: str, indices: Iterable[int]) -> Column:
    return expr(f"array({', '.join(map(agg_template.format, indices))}) as {alias}")


def monthly_baseline(profile: DataFrame) -> DataFrame:
    """Return the average monthly units of each SKU with a positive baseline."""
    positive = profile.filter("baseline_units > 0")
    return positive.selectExpr("sku_key", "baseline_months as months", "baseline_units")


def seasonal_index(profile: DataFrame, as_of: date) -> DataFrame:
    """Return the seasonal index per SKU with a positive baseline and calendar month with sales."""
    exploded = profile.filter("baseline_units > 0").selectExpr(
        "*", "posexplode(arrays_zip(source_years, seasons)) as (ahead, last)"
    )
    return exploded.selectExpr(
        "sku_key",
        f"({as_of.month} + ahead - 1) % 12 + 1 as sale_month",
        "last.source_years as source_year",
        "last.seasons / baseline_units as coef",
    ).filter("source_year is not null")


def peak_month(sales: DataFrame, as_of: date) -> DataFrame:
    """Return the peak month of each SKU with sales lines last year, scanning only that year."""
    is_last_year = in_period(
        "sale_date", date(as_of.year - 1, 1, 1), date(as_of.year, 1, 1)
    )
    lines = with_sku_key(sales.filter(is_last_year)).selectExpr(
        "sku_key",
        "1 as years_ago",
        "month(sale_date) as sale_month",
        "quantity as units",
    )
    return (
        lines.groupBy("sku_key")
        .agg(*_last_year_aggregates())
        .selectExpr("sku_key", *PEAK_EXPRS)
    )


def with_seasonality(products: DataFrame, profile: DataFrame, as_of: date) -> DataFrame:
    """Join each product to its ``seasonal_profile`` and add the ``with_horizon`` columns."""
    return with_horizon(products.join(profile, "sku_key", "left"), as_of)


def with_horizon(products: DataFrame, as_of: date | Column) -> DataFrame:
    """Add the planning horizon of an order placed on ``as_of`` to products with a profile.

    ``months`` is the number of calendar months spanned by the lead and safety days, capped at
    twelve. ``coef`` is their mean seasonal index, with a missing index defaulting to 1. Both are
    null if ``lead_days`` or ``safety_days`` is null.
    """
    as_of_col = lit(as_of)
    horizon_days = expr("int(least(greatest(lead_days + safety_days, -366), 366))")
    month_span = (
        month_index(date_add(as_of_col, horizon_days)) - month_index(as_of_col) + 1
    )
    has_terms = expr("lead_days is not null and safety_days is not null")
    months = when(has_terms & (month_span > 0), least(month_span, lit(HORIZON_MONTHS)))
    index_sql = "ifnull(if(baseline_units > 0, units / baseline_units, null), 1)"
    sum_sql = f"aggregate(slice(seasons, 1, months), 0d, (so_far, units) -> so_far + {index_sql})"
    coef = expr(f"ifnull({sum_sql}, months) / months")
    return products.withColumn("months", months).withColumn("coef", coef)


def horizon_seasonality(
    products: DataFrame, profile: DataFrame, as_of: date
) -> DataFrame:
    """Return the horizon months and mean seasonal index of products with a planning horizon."""
    covered = with_seasonality(products, profile, as_of).filter("months is not null")
    return covered.select("sku_key", "sku", "months", "coef")
