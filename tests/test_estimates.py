"""Test sketch error bounds and model accuracy on held-out data."""

from collections import Counter, defaultdict
from datetime import date
from random import Random

import numpy as np
import pytest

from sparestock.plans import forecasts, sales
from sparestock.sql_checks import build_check_sql
from tests.comparison import (
    assert_same_rows,
    connect,
    get_single_row,
    collect_sorted_rows,
)
from tests.tables import day, product, read_rows, sale, stock


def query_statement_result(data_dir, statement_name, query):
    """Run ``query`` with the named statement available as the CTE ``t`` and return its rows."""
    with connect(data_dir) as db:
        return db.sql(
            f"WITH t AS ({build_check_sql(statement_name)}) {query}"
        ).fetchall()


@pytest.fixture(params=["sf0.1", "messy"])
def data_dir(request, sample, messy):
    return messy if request.param == "messy" else sample(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = query_statement_result(
        data_dir,
        "categorised_sales",
        """SELECT category, coalesce(month, 'TODOS'), count(*),
               count(DISTINCT (account, voucher_id)) FILTER (voucher_id IS NOT NULL),
               count(DISTINCT sku)
           FROM t GROUP BY category, ROLLUP (month)""",
    )
    estimates = collect_sorted_rows(sales.approx_distinct_activity(spark, data_dir))
    for estimate, expected in zip(estimates, sorted(exact), strict=True):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05, abs=3)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    daily_units = defaultdict(list)
    daily_sql = (
        "SELECT category, sum(quantity) FROM t GROUP BY category, sku, sale_date"
    )
    for category, units in query_statement_result(
        data_dir, "categorised_sales", daily_sql
    ):
        daily_units[category].append(units)
    estimates = collect_sorted_rows(sales.approx_demand_quantiles(spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(
        (name, len(daily_units[name])) for name in daily_units
    )
    for category, _, *quantiles in estimates:
        values = np.array(daily_units[category])
        for probability, value in zip([0.5, 0.9, 0.99], quantiles):
            assert value in values
            assert (
                (values < value).mean() - 0.005
                <= probability
                <= (values <= value).mean() + 0.005
            )


def assert_top_sellers(spark, data_dir):
    monthly_sql = (
        "SELECT date_trunc('month', sale_date)::DATE, sku, count(*) FROM t GROUP BY ALL"
    )
    counts, totals = {}, Counter()
    for month, sku, lines in query_statement_result(
        data_dir, "firm_sales", monthly_sql
    ):
        counts[month, sku] = lines
        totals[month] += lines
    reported = collect_sorted_rows(sales.approx_top_sellers(spark, data_dir))
    for month, sku, lines, month_lines in reported:
        assert month_lines == totals[month]
        assert (
            abs(lines - counts[month, sku]) <= 0.001 * month_lines <= counts[month, sku]
        )
    heavy_hitters = {
        key for key, lines in counts.items() if lines >= 0.002 * totals[key[0]]
    }
    assert heavy_hitters and heavy_hitters <= {row[:2] for row in reported}


def test_top_sellers_are_all_reported(spark, data_dir):
    assert_top_sellers(spark, data_dir)


def test_top_sellers_are_reported_when_cardinality_exceeds_sketch_capacity(
    spark, tables
):
    skus = [f"RARE{n}" for n in range(60_000)] + [
        f"TOP{n}" for n in range(200) for _ in range(n)
    ]
    Random(1).shuffle(skus)
    assert_top_sellers(spark, tables(raw_sales=[sale(sku, day(), 1) for sku in skus]))


def test_forecast_outperforms_flat_rate_baseline(spark, data_dir):
    forecast = forecasts.demand_forecast(spark, data_dir).toArrow()
    expected_sql = """
        SELECT sku, sum(if(date_trunc('month', sale_date) = DATE '2026-06-01', quantity, 0)),
            sum(if(DATE '2026-06-01' - sale_date BETWEEN 1 AND 90, quantity, 0)) / 3
        FROM t GROUP BY sku HAVING bool_or(sale_date BETWEEN '2025-06-01' AND '2026-05-31')"""
    result_rows = collect_sorted_rows(forecast, "sku", "actual_units", "flat_units")
    assert_same_rows(
        result_rows, query_statement_result(data_dir, "firm_sales", expected_sql)
    )
    predicted, actual, baseline = (column.to_numpy() for column in forecast.columns[1:])
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    if len(result_rows) >= 500:
        assert abs(predicted - actual).sum() <= 0.9 * abs(baseline - actual).sum()


def test_stocked_out_skus_have_higher_risk_scores(spark, data_dir):
    risks = forecasts.stockout_risk(spark, data_dir).toPandas()
    assert len(risks) and risks.risk.between(0, 1).all()
    levels = defaultdict(Counter)
    for row in read_rows(data_dir, "stock_snapshots"):
        if row["sku"] is not None:
            levels[row["snapshot_date"]][row["sku"].strip().upper()] += (
                row["available"] or 0
            )
    week = [
        levels[snapshot_date]
        for snapshot_date in levels
        if day(-7) < snapshot_date <= day()
    ]
    in_stock = [(sku, units) for sku, units in levels[day(-7)].items() if units > 0]
    outcomes = [
        (sku, units, any(level[sku] <= 0 for level in week)) for sku, units in in_stock
    ]
    assert_same_rows(risks[["sku", "stock", "ran_out"]].values.tolist(), outcomes)
    positives = risks.risk[risks.ran_out].to_numpy()
    negatives = risks.risk[~risks.ran_out].to_numpy()
    if len(positives) >= 100:
        assert (positives[:, None] > negatives).mean() >= 0.85


def test_future_data_does_not_leak_into_forecast_or_risk(spark, sample, tables):
    data_dir = sample("sf0.01")
    lines = read_rows(data_dir, "raw_sales")
    snapshots = read_rows(data_dir, "stock_snapshots")
    for job, column, cutoff in [
        (forecasts.demand_forecast, "forecast_units", date(2026, 6, 1)),
        (forecasts.stockout_risk, "risk", day(-7)),
    ]:
        truncated_dir = tables(
            products=read_rows(data_dir, "products"),
            raw_sales=[row for row in lines if (row["sale_date"] or cutoff) < cutoff],
            stock_snapshots=[
                row for row in snapshots if row["snapshot_date"] <= cutoff
            ],
        )
        truncated, full = (
            collect_sorted_rows(job(spark, d), "sku", column)
            for d in (truncated_dir, data_dir)
        )
        assert dict(truncated) == pytest.approx(dict(full), rel=1e-6)


def test_clusters_explain_seasonal_profile_variance(spark, data_dir):
    monthly_sql = """SELECT sku, month(sale_date), sum(quantity) FROM t
        WHERE sale_date BETWEEN '2024-07-01' AND '2026-06-30' GROUP BY ALL"""
    units = defaultdict(lambda: np.zeros(12))
    for sku, month, quantity in query_statement_result(
        data_dir, "firm_sales", monthly_sql
    ):
        units[sku][month - 1] = quantity
    result = forecasts.seasonal_clusters(spark, data_dir).toPandas()
    assert sorted(result.sku) == sorted(sku for sku in units if units[sku].sum() >= 100)
    profiles = np.array([units[sku] / units[sku].sum() for sku in result.sku])
    centroids = np.array(
        [profiles[result.cluster == n].mean(axis=0) for n in result.cluster]
    )
    assert result.distance.tolist() == pytest.approx(
        np.linalg.norm(profiles - centroids, axis=1)
    )
    if len(result) >= 100:
        assert set(result.cluster) == {0, 1, 2, 3}
        assert (result.distance**2).sum() <= 0.7 * (
            (profiles - profiles.mean(axis=0)) ** 2
        ).sum()


def test_categories_are_predicted_for_held_out_products(spark, sample):
    predicted = forecasts.category_from_name(spark, sample("sf0.1")).toPandas()
    held_out = predicted[predicted.role == "test"]
    assert (held_out.category == held_out.predicted_category).mean() >= 0.78
    assert set(predicted.predicted_category) <= set(
        predicted.category[predicted.role == "train"]
    )


def test_predicted_category_depends_only_on_product_name(spark, tables):
    examples = {
        1: ("Fridge door", "Cold"),
        2: ("Fridge shelf", "Cold"),
        3: ("Oven knob", "Heat"),
        4: ("Oven fan", "Heat"),
        6: ("Oven door", "Heat"),
        7: (" FRIDGE DOOR", " "),
        8: ("?", None),
        9: (" ", "Cold"),
        10: ("Fridge", "Wrong"),
    }
    rows = [
        product("A", row_id=n, product_name=name, category=label)
        for n, (name, label) in examples.items()
    ]
    predicted = forecasts.category_from_name(spark, tables(products=rows))
    assert collect_sorted_rows(predicted, "row_id", "role", "predicted_category")[
        5:
    ] == [
        (7, "fill", "Cold"),
        (8, "fill", "Heat"),
        (10, "test", "Cold"),
    ]
    untrained = forecasts.category_from_name(spark, tables(products=rows[-1:]))
    assert get_single_row(untrained)["predicted_category"] is None


def test_stockout_correction_recovers_censored_demand(spark, tables):
    rng = Random(2)
    skus = [*map(str, range(60))]
    lines = []
    snapshots = []
    true_demand = Counter()
    for index, sku in enumerate(skus):
        for offset in range(-90, 0):
            units = rng.randint(0, 6)
            true_demand[sku] += units
            if offset < -(index % 30):
                lines.append(sale(sku, day(offset), units))
                snapshots += [stock(sku, 10, day(offset))] * (offset >= -30)
    data_dir = tables(
        products=[*map(product, skus)], raw_sales=lines, stock_snapshots=snapshots
    )
    result = forecasts.stockout_corrected_demand(spark, data_dir).toPandas()
    true_daily_demand = result.sku.map(true_demand) / 90
    assert result.stockout_days.tolist() == [int(sku) % 30 for sku in result.sku]
    assert (result.lost_units[result.stockout_days == 0] == 0).all()
    baseline_error = (result.daily_demand - true_daily_demand).abs().sum()
    assert (
        result.corrected_daily_demand - true_daily_demand
    ).abs().sum() < baseline_error / 3


def test_stockout_correction_never_lowers_demand(spark, messy):
    result = forecasts.stockout_corrected_demand(spark, messy).toPandas()
    assert len(result) and result.sku.is_unique and not result.isna().any(axis=None)
    assert (result.corrected_daily_demand >= result.daily_demand).all()
