"""Point-in-time plans and forecast backtests, computed for many dates in one pass.

Each as-of date has its own lookback periods, and replicating every sale per date would multiply the
data volume. Instead the calendar is split into intervals at every month and period boundary, sales
are pre-aggregated per SKU and interval, and only those totals are replicated. The size of the
broadcast tables is bounded by the calendar, not by the sales volume.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lag, lit, when

from sparestock.config import DEMAND_DAYS
from sparestock.functions.dates import in_period, month_start
from sparestock.functions.numbers import settled
from sparestock.operators import demand, replenishment, seasonality, stock
from sparestock.operators.demand import demand_start
from sparestock.operators.keys import stack, with_sku_key
from sparestock.operators.seasonality import history_start
from sparestock.parallel import spread
from sparestock.sources.scratch import materialize
from sparestock.sources.tables import create_empty_df, create_small_df

ONE_DAY = timedelta(days=1)

PLAN_HISTORY_SCHEMA = """
    plan_date date, sku string, stock double, projected_daily_demand double, units_to_order bigint,
    status string, previous_status string"""

# Entry sources: units sold, units sold in bundles, stock, or a product placeholder (no quantity).
SOLD, BUNDLED, STOCKED, PLANNED = range(4)


class Period(NamedTuple):
    """The range [``start``, ``end``) over which a date's ``measure`` sums one source's entries."""

    measure: str
    as_of: date
    start: date
    end: date
    source: int = SOLD


def plan_history(
    products: DataFrame,
    sales: DataFrame,
    bundles: DataFrame,
    snapshots: DataFrame,
    dates: Sequence[date],
) -> DataFrame:
    """Rebuild the plan for each snapshot date from sales known by then, with the previous status.

    All dates in a month share the same full months of history, so the seasonal profile is built
    once per month and each date only adds the partial month at either end of its history.
    """
    if not dates:
        return create_empty_df(sales.sparkSession, PLAN_HISTORY_SCHEMA)
    daily_periods = [
        period for day in dates for period in _build_daily_periods(day, dates[0])
    ]
    monthly_periods = [
        Period("history", month, month_start(history_start(month), 1), month)
        for month in sorted({month_start(day) for day in dates})
    ]
    interval_sales = materialize(
        _aggregate_sales_by_interval(sales, [*daily_periods, *monthly_periods])
    )
    entries = _build_plan_entries(interval_sales, products, bundles, snapshots, dates)
    measures = demand.with_daily_demand(_aggregate_measures(entries, daily_periods))
    profiles = _build_seasonal_profiles(
        interval_sales, monthly_periods
    ).withColumnsRenamed({"sku_key": "profiled_sku", "as_of": "month"})
    # Match the month by range rather than equality so that rows stay partitioned by SKU alone.
    join_condition = expr(
        "profiled_sku = sku_key and as_of between month and last_day(month)"
    )
    plan_inputs = (
        measures.fillna(0.0, ["stock", "daily_demand"])
        .join(products, "sku_key")
        .join(profiles, join_condition, "left")
    )
    plans = replenishment.calculate_replenishment(
        seasonality.with_horizon(_with_partial_months(plan_inputs), col("as_of"))
    )
    sku_window = Window.partitionBy("sku_key").orderBy("as_of")
    return plans.select(
        col("as_of").alias("plan_date"),
        "sku",
        "stock",
        "projected_daily_demand",
        "units_to_order",
        "status",
        lag("status").over(sku_window).alias("previous_status"),
    )


def _build_daily_periods(as_of: date, first_date: date) -> list[Period]:
    next_day = as_of + ONE_DAY
    lookback_start = history_start(as_of)
    return [
        Period("units_90d_direct", as_of, demand_start(as_of), next_day),
        Period("units_90d_bundles", as_of, demand_start(as_of), next_day, BUNDLED),
        Period("oldest_month", as_of, lookback_start, month_start(lookback_start, 1)),
        Period("this_month", as_of, month_start(as_of), next_day),
        Period("stock", as_of, as_of, next_day, STOCKED),
        Period("planned", as_of, first_date, first_date + ONE_DAY, PLANNED),
    ]


def _build_plan_entries(
    interval_sales: DataFrame,
    products: DataFrame,
    bundles: DataFrame,
    snapshots: DataFrame,
    dates: Sequence[date],
) -> DataFrame:
    """Union the inputs to the daily periods. Placeholders give each product a row on every date."""
    sale_date = col("sale_date")
    first_date = dates[0]
    last_date = dates[-1]
    is_recent = sale_date >= demand_start(first_date)
    in_oldest_months = sale_date < month_start(history_start(last_date), 1)
    direct_totals = interval_sales.filter(is_recent).withColumnRenamed(
        "quantity", "units_90d_direct"
    )
    bundled_totals = demand.bundle_demand(direct_totals, bundles, by=["sale_date"])
    stock_levels = stock.aggregate_daily_stock(
        snapshots.filter(col("snapshot_date").between(first_date, last_date))
    )
    entry_cols = ["sku_key", "sale_date", "quantity"]
    return stack(
        [
            interval_sales.filter(is_recent | in_oldest_months),
            bundled_totals.toDF(*entry_cols).withColumn("source", lit(BUNDLED)),
            stock_levels.toDF(*entry_cols).withColumn("source", lit(STOCKED)),
            products.selectExpr(
                "sku_key", f"date '{first_date}' as sale_date", f"{PLANNED} as source"
            ),
        ]
    )


def _with_partial_months(plan_inputs: DataFrame) -> DataFrame:
    """Add the two partial months to a full-month profile. Both are in the as-of calendar month."""
    baseline = """try_divide(
        ifnull(baseline_units * baseline_months, 0) + ifnull(this_month, 0),
        ifnull(baseline_months, 0) + int(this_month is not null))"""
    current_season = """case when has_this_month then this_month
        when source_years[0] is not null then seasons[0] else oldest_month end"""
    later_seasons = "ifnull(slice(seasons, 2, 11), array_repeat(double(null), 11))"
    return plan_inputs.withColumns(
        {
            "baseline_units": expr(baseline),
            "seasons": expr(f"array({current_season}) || {later_seasons}"),
        }
    )


def backtest_projections(sales: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Compare flat and seasonal monthly forecasts with actuals at each first-of-month cutoff."""
    history_periods = [
        Period("history", day, history_start(day), day) for day in cutoffs
    ]
    measure_periods = [Period("recent", day, demand_start(day), day) for day in cutoffs]
    measure_periods += [
        Period("actual", day, day, month_start(day, 1)) for day in cutoffs
    ]
    interval_sales = _aggregate_sales_by_interval(
        sales, [*history_periods, *measure_periods]
    )
    flat_forecast = f"recent / {DEMAND_DAYS} * day(last_day(as_of))"
    seasonal_index = (
        "ifnull(if(baseline_units > 0, seasons[0] / baseline_units, null), 1)"
    )
    forecasts = (
        _aggregate_measures(interval_sales, measure_periods)
        .filter("recent > 0")
        .join(
            _build_seasonal_profiles(interval_sales, history_periods, months_ahead=1),
            ["sku_key", "as_of"],
            "left",
        )
        .selectExpr(
            "as_of as cutoff",
            "sku_key",
            f"{flat_forecast} as flat_units",
            f"{flat_forecast} * {seasonal_index} as seasonal_units",
            "ifnull(actual, 0) as actual_units",
        )
    )
    flat_error = settled("abs(flat_units - actual_units)")
    seasonal_error = settled("abs(seasonal_units - actual_units)")
    best_model = (
        when(seasonal_error < flat_error, "seasonal")
        .when(flat_error < seasonal_error, "flat")
        .otherwise("tie")
    )
    return forecasts.withColumn("winner", best_model)


def _aggregate_sales_by_interval(
    sales: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    """Sum sales per SKU and interval between period or month boundaries, dated at its start."""
    bounds = sorted({day for period in periods for day in (period.start, period.end)})
    days = (bounds[0] + ONE_DAY * n for n in range((bounds[-1] - bounds[0]).days))
    split_dates = sorted({*bounds, *(day for day in days if day.day == 1)})
    intervals = create_small_df(
        sales.sparkSession, pairwise(split_dates), "cut date, next_cut date"
    )
    interval_lookup = intervals.selectExpr(
        "cut", "explode(sequence(cut, next_cut - 1)) as sale_date"
    )
    return (
        with_sku_key(sales.filter(in_period("sale_date", bounds[0], bounds[-1])))
        .join(broadcast(interval_lookup), "sale_date")
        .groupBy("sku_key", col("cut").alias("sale_date"))
        .agg(F.sum("quantity").alias("quantity"), lit(SOLD).alias("source"))
    )


def _build_period_calendar(spark: SparkSession, periods: Sequence[Period]) -> DataFrame:
    """Return one row per period and day. It fans out rows, so join it after their last shuffle."""
    schema = "measure string, as_of date, start date, until date, source int"
    calendar = create_small_df(spark, periods, schema).selectExpr(
        "measure", "as_of", "source", "explode(sequence(start, until - 1)) as sale_date"
    )
    return broadcast(calendar)


def _aggregate_measures(entries: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Sum each measure per SKU and ``as_of``; ``has_<measure>`` flags whether it had entries."""
    measure_names = dict.fromkeys(period.measure for period in periods)
    calendar = _build_period_calendar(entries.sparkSession, periods)
    period_entries = spread(entries, "sku_key").join(calendar, ["source", "sale_date"])
    return period_entries.groupBy("sku_key", "as_of").agg(
        *(
            expr(f"sum(if(measure = '{name}', quantity, null)) as {name}")
            for name in measure_names
        ),
        *(expr(f"bool_or(measure = '{name}') as has_{name}") for name in measure_names),
    )


def _build_seasonal_profiles(
    interval_sales: DataFrame, periods: Sequence[Period], months_ahead: int = 12
) -> DataFrame:
    """Build the ``seasonal_profile`` of each period. Periods must consist of full months."""
    monthly_units = seasonality.aggregate_monthly_units(
        spread(interval_sales, "sku_key")
    )
    month_starts = _build_period_calendar(interval_sales.sparkSession, periods).filter(
        "day(sale_date) = 1"
    )
    period_months = month_starts.selectExpr(
        "as_of", "year(sale_date) as sale_year", "month(sale_date) as sale_month"
    )
    period_units = monthly_units.join(period_months, ["sale_year", "sale_month"])
    return seasonality.seasonal_profile(
        period_units, col("as_of"), ["as_of"], months_ahead
    )
