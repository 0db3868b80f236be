"""Incremental aggregation of weekly demand from a stream of sales lines."""

from pyspark.sql import DataFrame, SparkSession

from sparestock.functions.numbers import checksum, total
from sparestock.operators import vouchers
from sparestock.operators.keys import stack, with_sku_key
from sparestock.operators.sales_history import get_revised_keys
from sparestock.operators.staging import clean_sales
from sparestock.operators.vouchers import BY_VOUCHER, SALE, VOUCHER_KEY
from sparestock.plans.ingest import JOURNALS, MERGED
from sparestock.sources.scratch import materialize
from sparestock.sources.store import Change, Parts, Store, Table
from sparestock.sources.tables import create_empty_df
from sparestock.streaming.runner import (
    DEFAULT_BATCH_CONFIG,
    Pace,
    read_source_stream,
    run_two_phase_stream,
)

WEEKLY, COUNTED = "weekly_demand", "counted_sales"
WEEKLY_SCHEMA = (
    "sku string, week_start date, lines bigint, units double, quoted_units double"
)
COUNTED_SCHEMA = """
    sale_date date, account string, voucher_id bigint, sku_key string, quantity double,
    is_quote boolean, checksum bigint"""
WEEK_START_EXPR = "trunc(sale_date, 'week')"

# Offset keys tracking how many folders of loaded sales and merged vouchers have been aggregated.
LOADS_COUNTED = "stream_weekly_demand.loads"
MERGES_COUNTED = "stream_weekly_demand.merges"


def stream_weekly_demand(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = DEFAULT_BATCH_CONFIG,
) -> DataFrame:
    """Maintain line counts and unit totals per SKU and week, deduplicating identical lines.

    Lines arrive as files or are loaded into the same store by another job. Duplicates can arrive
    arbitrarily late, so deduplication state must be retained indefinitely. It would outgrow the
    executors' state stores, so it is kept in a table. Both the state and the totals are
    partitioned by week, and each batch reads and rewrites only the affected partitions.

    Once a merge in the same store has voided or edited a voucher, only that revision counts,
    even if the original lines are redelivered.
    """
    store = Store(spark, data_dir, store_dir)
    sales = read_source_stream(store, "raw_sales", pace)
    run_two_phase_stream(
        store,
        "stream_weekly_demand",
        sales,
        _aggregate_landed_sales,
        _aggregate_stored_sales,
        pace,
    )
    return store.written(WEEKLY, WEEKLY_SCHEMA)


def _aggregate_landed_sales(store: Store, sales: DataFrame) -> None:
    if not sales.isEmpty():
        with store.change("stream_weekly_demand") as change:
            _aggregate_new_lines(store, change, sales)


def _aggregate_stored_sales(store: Store, _run_ends: bool) -> None:
    for table_name, offset_key, aggregate in (
        (JOURNALS[SALE], LOADS_COUNTED, _aggregate_new_lines),
        (MERGED, MERGES_COUNTED, _apply_revisions),
    ):
        journal = store.version.tables.get(table_name, Table(""))
        if new_folders := journal.folders[store.version.marks.get(offset_key, 0) :]:
            with store.change("stream_weekly_demand") as change:
                aggregate(store, change, store.scan(Table(journal.schema, new_folders)))
                change.marks[offset_key] = len(journal.folders)


def _compact_lines(lines: DataFrame) -> DataFrame:
    """Select the key and measure columns, plus a row checksum for deduplication."""
    columns = ["sale_date", *VOUCHER_KEY, "sku_key", "quantity", "is_quote"]
    return with_sku_key(lines).select(
        *columns, checksum(*lines.columns).alias("checksum")
    )


def _aggregate_new_lines(store: Store, change: Change, sales: DataFrame) -> None:
    lines = _compact_lines(clean_sales(sales))
    if store.has(MERGED):
        revised_keys = get_revised_keys(store.read(MERGED))
        lines = vouchers.filter_new_vouchers(materialize(lines), revised_keys).select(
            lines.columns
        )
    new_lines, weekly_partitions = lines.distinct(), Parts("week_start")
    if store.has(COUNTED):
        affected_weeks = Parts.of(lines, WEEK_START_EXPR)
        existing_lines = store.read(COUNTED, parts=affected_weeks)
        weekly_partitions = Parts("week_start", affected_weeks.values)
        join_condition = [
            new_lines[name].eqNullSafe(existing_lines[name]) for name in lines.columns
        ]
        new_lines = new_lines.join(existing_lines, join_condition, "left_anti")
    new_lines = change.append(COUNTED, new_lines, WEEK_START_EXPR)
    totals = _update_weekly_totals(
        store.written(WEEKLY, WEEKLY_SCHEMA, weekly_partitions), new_lines
    )
    change.replace_parts(WEEKLY, totals, weekly_partitions)


def _apply_revisions(store: Store, change: Change, merged: DataFrame) -> None:
    """Replace the lines of revised vouchers and recompute totals for the affected weeks."""
    revised_keys = get_revised_keys(merged)
    latest_vouchers = vouchers.assemble_vouchers(merged, latest=True)
    revised_lines = materialize(
        _compact_lines(clean_sales(vouchers.sales_lines(latest_vouchers)))
    )
    recent_lines = vouchers.prune_history(
        store.written(COUNTED, COUNTED_SCHEMA), revised_keys
    )
    affected_weeks = Parts.of(
        stack(
            [revised_lines, recent_lines.join(revised_keys, BY_VOUCHER, "left_semi")]
        ),
        WEEK_START_EXPR,
    )
    unchanged_lines = store.written(COUNTED, COUNTED_SCHEMA, affected_weeks).join(
        revised_keys, BY_VOUCHER, "left_anti"
    )
    lines = change.replace_parts(
        COUNTED, stack([revised_lines, unchanged_lines]), affected_weeks
    )
    totals = _update_weekly_totals(create_empty_df(store.spark, WEEKLY_SCHEMA), lines)
    change.replace_parts(WEEKLY, totals, Parts("week_start", affected_weeks.values))


def _update_weekly_totals(weekly_totals: DataFrame, lines: DataFrame) -> DataFrame:
    increments = lines.selectExpr(
        "sku_key as sku",
        f"{WEEK_START_EXPR} as week_start",
        "1L as lines",
        "quantity as units",
        "if(is_quote, quantity, 0) as quoted_units",
    )
    agg_exprs = [total(name).alias(name) for name in ("lines", "units", "quoted_units")]
    return (
        stack([weekly_totals, increments]).groupBy("sku", "week_start").agg(*agg_exprs)
    )
