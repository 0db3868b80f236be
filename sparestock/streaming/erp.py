"""End-to-end streaming pipeline from ERP responses to the order book, processed by day."""

from datetime import date
from functools import partial
from itertools import batched, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit

from sparestock.config import DEFAULT_AS_OF
from sparestock.functions.dates import utc_date
from sparestock.functions.numbers import total
from sparestock.operators.keys import stack, with_sku_key
from sparestock.operators.stock import list_snapshot_dates
from sparestock.operators.vouchers import BY_VOUCHER, RETURN, SALE, VOUCHER_KEY
from sparestock.parallel import run_concurrently
from sparestock.plans.ingest import (
    load_vouchers,
    assemble_pending_vouchers,
    rebuild_snapshots,
)
from sparestock.plans.receipts import LAST_DAY, detect_receipts, read_credits
from sparestock.sources.store import Change, Parts, Store
from sparestock.streaming.receipts import SNAPSHOTS_PER_VERSION, detect_daily_receipts
from sparestock.streaming.runner import (
    DEFAULT_BATCH_CONFIG,
    Pace,
    read_source_stream,
    run_two_phase_stream,
)

JOB = "stream_erp_to_orders"

# Tables holding the staged responses of incomplete days and the lines loaded per complete day.
UNFINISHED = "unfinished_responses"
MOVEMENTS = "daily_movements"
MOVEMENTS_SCHEMA = """
    run_date date, account string, voucher_id bigint, sku string, sold double, returned double,
    return_date date"""


def stream_erp_to_orders(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    pace: Pace = DEFAULT_BATCH_CONFIG,
    warehouses: dict | None = None,
) -> DataFrame:
    """Ingest each day's sales, returns and stock as they arrive, and detect its receipts.

    The source tables reflect ``as_of``, so detection runs for that date first. A later day is
    complete once a response for a subsequent day arrives, or a run ends after consuming all
    available input. Late responses are still loaded, but detection is never rerun for a day. See
    ``sync_stock`` for ``warehouses``. Returns units sold, returned, in stock and credited per day
    and SKU.
    """
    store = Store(spark, data_dir, store_dir)
    detect_receipts(store, as_of)
    process_days = partial(_process_complete_days, as_of, warehouses)
    run_two_phase_stream(
        store,
        JOB,
        read_source_stream(store, "erp_responses", pace),
        _stage_responses,
        process_days,
        pace,
    )
    snapshots = with_sku_key(store.written("stock_snapshots"))
    metric_dfs = [
        with_sku_key(store.written(MOVEMENTS, MOVEMENTS_SCHEMA)),
        snapshots.selectExpr(
            "snapshot_date as run_date", "sku_key", "available as stock"
        ),
        read_credits(store).selectExpr(
            "day as run_date", "sku_key", "credit as credited"
        ),
    ]
    daily_metrics = stack(metric_dfs).filter(col("run_date") > as_of)
    return daily_metrics.groupBy("run_date", col("sku_key").alias("sku")).agg(
        *(total(name).alias(name) for name in ("sold", "returned", "stock", "credited"))
    )


def _stage_responses(store: Store, responses: DataFrame) -> None:
    if not responses.isEmpty():
        dated_responses = responses.withColumn("run_date", utc_date("run_at"))
        with store.change(JOB) as change:
            change.append(UNFINISHED, dated_responses, "run_date")


def _process_complete_days(
    as_of: date, warehouses: dict | None, store: Store, run_ends: bool
) -> None:
    """Load all complete days in one commit, then detect daily receipts from the stored data."""
    complete_days = store.written_days(UNFINISHED)[: None if run_ends else -1]
    if start_date := min((day for day in complete_days if day > as_of), default=None):
        partitions = Parts("run_date", [day.isoformat() for day in complete_days])
        responses = store.read(UNFINISHED, parts=partitions)
        with store.change(JOB) as change:
            run_concurrently(
                store.spark,
                lambda: _load_days(
                    store, change, responses.drop("run_date"), start_date
                ),
                lambda: rebuild_snapshots(store, change, complete_days, warehouses),
                lambda: change.replace_parts(
                    UNFINISHED, responses.limit(0), partitions
                ),
            )
    _detect_deliveries(store)


def _load_days(
    store: Store, change: Change, responses: DataFrame, start_date: date
) -> None:
    """Load vouchers, dating movements by the latest of header run, detail run and ``start_date``."""
    voucher_batch = assemble_pending_vouchers(store, responses)
    sales, returns = load_vouchers(store, change, voucher_batch, [SALE, RETURN])
    completion_date = greatest(
        "header.run_date", "detail.run_date", lit(start_date)
    ).alias("run_date")
    lines = stack(
        df.withColumnRenamed("quantity", name)
        for df, name in ((sales, "sold"), (returns, "returned"))
    ).join(voucher_batch.select(*VOUCHER_KEY, completion_date), BY_VOUCHER)
    change.append(
        MOVEMENTS, lines.select(store.written(MOVEMENTS, MOVEMENTS_SCHEMA).columns)
    )


def _detect_deliveries(store: Store) -> None:
    last_processed_day = store.marked_date(LAST_DAY)
    pending_days = {
        day for day in store.written_days("stock_snapshots") if day > last_processed_day
    }
    if not pending_days:
        return
    snapshots = store.read("stock_snapshots")
    # Each day deducts the previous day's returns, excluding any that had not been loaded by then.
    movements = store.written(MOVEMENTS, MOVEMENTS_SCHEMA).filter(
        col("run_date") > last_processed_day
    )
    late_returns = movements.filter("run_date > date_add(return_date, 1)")
    returns = store.read("raw_returns").join(late_returns, BY_VOUCHER, "left_anti")
    pairs = (
        pair
        for pair in pairwise(list_snapshot_dates(snapshots))
        if pair[1] in pending_days
    )
    for pair_batch in batched(pairs, SNAPSHOTS_PER_VERSION):
        with store.change(JOB) as change:
            detect_daily_receipts(store, change, pair_batch, snapshots, returns)
