"""Jobs that ingest landed ERP responses into the sales, returns and stock tables.

Loads are incremental and parse only the files that have landed since the last run. Incomplete
vouchers remain pending in the store, and the keys of processed vouchers are retained permanently.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from sparestock.functions.dates import is_on_utc_days, utc_date
from sparestock.operators import sales_history, stock, stock_feed, vouchers
from sparestock.operators.keys import stack, drop_sku_key
from sparestock.operators.vouchers import BY_VOUCHER, RETURN, SALE, VOUCHER_KEY
from sparestock.parallel import run_concurrently
from sparestock.sources.arrivals import read_new_files
from sparestock.sources.schemas import SOURCE_SCHEMAS
from sparestock.sources.scratch import checkpoint_rows, materialize
from sparestock.sources.store import Change, Parts, Store
from sparestock.sources.tables import create_empty_df

# Maps each voucher kind to its target table and the function that builds its lines.
LOAD_TARGETS = {
    SALE: ("raw_sales", vouchers.sales_lines),
    RETURN: ("raw_returns", vouchers.return_lines),
}

# Append-only journals of all lines as originally loaded.
JOURNALS = {SALE: "loaded_sales", RETURN: "loaded_returns"}

# State tables: pending vouchers, processed voucher keys and merged voucher versions.
WAITING = "waiting_vouchers"
SETTLED = "settled_vouchers"
MERGED = "merged_vouchers"

# Metadata key for the snapshot dates of the latest stock sync.
SYNCED_DAYS_MARK = "sync_stock.days"

MAX_INCREMENTAL_DEDUP_DAYS = 90


def voucher_headers(
    spark: SparkSession,
    data_dir: str,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Return one dated, classified header per listed voucher, optionally within a date range."""
    headers = vouchers.extract_voucher_headers(
        Store(spark, data_dir).read("erp_responses")
    )
    return vouchers.filter_headers_by_date(headers, first_date, last_date)


def ingest_sales(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append the lines of new sales vouchers to the sales history, and return them."""
    return load_new_vouchers(Store(spark, data_dir, store_dir), SALE)


def ingest_returns(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append the lines of new credit notes to the returns history, and return them."""
    return load_new_vouchers(Store(spark, data_dir, store_dir), RETURN)


def orphan_report(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load new sales like ``ingest_sales`` and record sold SKUs missing from the product master."""
    store = Store(spark, data_dir, store_dir)
    _, orphans = load_sales_and_orphans(store, get_latest_run_date(store))
    return orphans


def sync_stock(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    warehouses: dict | None = None,
) -> DataFrame:
    """Write a stock snapshot for each date with new pages and return the latest sync's snapshots.

    ``warehouses`` overrides the default enabled warehouses per account, for example
    {"north": {"13": "NORTE"}}.
    """
    return load_stock(Store(spark, data_dir, store_dir), warehouses)


def get_latest_run_date(store: Store) -> date | None:
    """Return the UTC date of the latest landed extraction run."""
    return store.read("erp_responses").agg(utc_date(F.max("run_at"))).first()[0]


def list_run_dates(responses: DataFrame) -> list[date]:
    """Return the distinct UTC run dates of the responses in ascending order."""
    return sorted(
        day for (day,) in responses.select(utc_date("run_at")).distinct().collect()
    )


def read_loaded_lines(store: Store, kind: str) -> DataFrame:
    """Read all lines of a voucher kind as originally loaded, ignoring later corrections."""
    return store.written(JOURNALS[kind], SOURCE_SCHEMAS[LOAD_TARGETS[kind][0]])


def assemble_pending_vouchers(store: Store, responses: DataFrame | None) -> DataFrame:
    """Merge new responses into the pending vouchers, materializing to parse the JSON only once."""
    if responses is None and store.has(WAITING):
        return store.read(WAITING)
    if responses is None:
        responses = create_empty_df(store.spark, SOURCE_SCHEMAS["erp_responses"])
    batch = materialize(
        vouchers.assemble_vouchers(vouchers.union_headers_and_details(responses))
    )
    if not store.has(WAITING):
        return batch
    if store.has(SETTLED):
        batch = vouchers.filter_new_vouchers(batch, store.read(SETTLED))
    return materialize(vouchers.assemble_vouchers(stack([batch, store.read(WAITING)])))


def load_vouchers(
    store: Store, change: Change, batch: DataFrame, kinds: Sequence[str]
) -> list[DataFrame]:
    """Load a batch from ``assemble_pending_vouchers`` and return the appended lines per kind.

    Vouchers of other loadable kinds, and those still missing a header or detail, remain pending.
    """
    kind_col = col("header.kind")
    is_loadable = kind_col.isin(*kinds) & isnotnull("detail")
    is_processed = isnotnull("header") & (is_loadable | ~kind_col.isin(*LOAD_TARGETS))
    pending = batch.filter(~is_processed).dropna(how="all", subset=["header", "detail"])
    _, _, *lines_by_kind = run_concurrently(
        store.spark,
        lambda: change.append(SETTLED, batch.filter(is_processed).select(VOUCHER_KEY)),
        lambda: change.replace(
            WAITING, pending.withColumn("unreadable", lit(0).cast("long"))
        ),
        *(partial(_append_lines, store, change, batch, kind) for kind in kinds),
    )
    return lines_by_kind


def _append_lines(
    store: Store, change: Change, batch: DataFrame, kind: str
) -> DataFrame:
    """Append lines and record metrics, skipping vouchers already loaded or removed by a merge."""
    table_name, build_lines = LOAD_TARGETS[kind]
    existing_keys = [store.read(table_name).select(VOUCHER_KEY)]
    if kind == SALE and store.has(MERGED):
        existing_keys.append(sales_history.get_revised_keys(store.read(MERGED)))
    new_vouchers = vouchers.filter_new_vouchers(
        vouchers.complete(batch, kind), stack(existing_keys)
    )
    lines, metrics = run_concurrently(
        store.spark,
        lambda: change.append(
            table_name, build_lines(new_vouchers), journal=JOURNALS[kind]
        ),
        lambda: vouchers.summarize_load(batch, kind).first().asDict(),
    )
    change.report[table_name] = {**metrics, "rows_written": lines.count()}
    return lines


def _load_unread(
    store: Store, change: Change, kind: str
) -> tuple[DataFrame, DataFrame]:
    responses, checkpoints = read_new_files(store, "erp_responses", "vouchers") or (
        None,
        {},
    )
    batch = assemble_pending_vouchers(store, responses)
    change.marks.update(checkpoints)
    return batch, *load_vouchers(store, change, batch, [kind])


def load_new_vouchers(store: Store, kind: str) -> DataFrame:
    """Load the new, complete vouchers of the given kind and return their lines."""
    with store.change(f"ingest_{kind}s") as change:
        _, lines = _load_unread(store, change, kind)
    return lines


def load_sales_and_orphans(
    store: Store, detected_on: date | None
) -> tuple[DataFrame, DataFrame]:
    """Commit new sales and their orphan SKUs atomically, so a restart cannot lose the report."""
    with store.change("ingest_sales") as change:
        batch, lines = _load_unread(store, change, SALE)
        orphans = vouchers.build_orphan_report(
            lines, batch, store.read("products"), detected_on
        )
        orphans = change.append("orphan_skus", orphans)
        change.report["orphan_skus"] = orphans.count()
    return lines, orphans


def load_stock(store: Store, warehouses: dict | None = None) -> DataFrame:
    """Rebuild snapshots with new pages and expose the latest as the ``consolidated_stock`` view."""
    if new_files := read_new_files(store, "erp_responses", "sync_stock"):
        run_dates = list_run_dates(new_files.rows.filter("feed = 'stock_page'"))
        with store.change("sync_stock") as change:
            rebuild_snapshots(store, change, run_dates, warehouses)
            change.marks.update(new_files.marks)
    latest = stock.get_latest_snapshot(store.read("stock_snapshots"))
    drop_sku_key(stock.consolidated_stock(latest)).createOrReplaceTempView(
        "consolidated_stock"
    )
    synced_partitions = Parts(
        "snapshot_date", store.version.marks.get(SYNCED_DAYS_MARK, [])
    )
    return store.written("stock_snapshots", parts=synced_partitions)


def rebuild_snapshots(
    store: Store, change: Change, run_dates: Sequence[date], warehouses: dict | None
) -> None:
    """Rebuild the snapshots for the given dates from all of their landed pages.

    Each snapshot overwrites only its own date partition, so the previous snapshot remains available
    for comparison and an empty extract leaves the stock unchanged.
    """
    raw_items = stock_feed.stock_items(
        store.read("erp_responses").filter(is_on_utc_days("run_at", run_dates))
    )
    items = checkpoint_rows(stock_feed.filter_enabled_warehouses(raw_items, warehouses))
    validation_counts = materialize(stock_feed.count_verdicts(items))
    snapshots = stock_feed.build_daily_snapshots(items, validation_counts)
    snapshots = change.replace_parts(
        "stock_snapshots", snapshots, Parts("snapshot_date")
    )
    status_counts, warehouse_counts = run_concurrently(
        store.spark,
        lambda: dict(validation_counts.groupBy("verdict").sum("count").collect()),
        lambda: dict(snapshots.groupBy("warehouse").count().collect()),
    )
    duplicate_count = status_counts.get(stock_feed.USABLE, 0) - sum(
        warehouse_counts.values()
    )
    change.report.update(
        status_counts, duplicates_removed=duplicate_count, rows=warehouse_counts
    )
    change.marks[SYNCED_DAYS_MARK] = [day.isoformat() for day in run_dates]


def repair_sales_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Remove duplicates caused by overlapping loads from the sales history.

    Removed rows are written to ``removed_sales``, with identical rows collapsed into one row and a
    count. Returns every remaining line with its original number of copies.
    """
    return deduplicate_sales_history(Store(spark, data_dir, store_dir))


def deduplicate_sales_history(store: Store) -> DataFrame:
    """Deduplicate sales, rewriting the affected partitions or, if too many, the whole table."""
    sales = store.read("raw_sales")
    dedup_result = sales_history.split_copies(sales)
    partitions = Parts.of(
        stack([dedup_result.survivors, dedup_result.removed]), "sale_date"
    )

    def write_unique_rows() -> DataFrame:
        if len(partitions.values) > MAX_INCREMENTAL_DEDUP_DAYS:
            # Restore date order to preserve data skipping for later scans.
            sorted_sales = sales_history.sort_by_date(dedup_result.single, sales)
            return change.replace("raw_sales", sorted_sales)
        rewritten = change.replace_parts(
            "raw_sales", dedup_result.single.filter(partitions.holds_row()), partitions
        )
        return stack([sales.filter(~partitions.holds_row()), rewritten])

    with store.change("repair_sales_history") as change:
        unique_rows, change.report["rows_removed"] = run_concurrently(
            store.spark,
            write_unique_rows,
            lambda: change.append("removed_sales", dedup_result.removed).count(),
        )
        change.append("raw_sales", dedup_result.survivors.drop("copies"))
    deduplicated = stack(
        [unique_rows.withColumn("copies", lit(1)), dedup_result.survivors]
    )
    return deduplicated.select(
        *sales_history.LINE_KEY, "sale_date", "quantity", "copies"
    )


def merge_voucher_revisions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge the latest ERP version of each listed voucher into the sales history.

    Edited vouchers are upserted and voided ones deleted; later loads never restore the old rows.
    Returns the merged history with a ``source`` column: 'feed' for lines written by a merge, and
    'stored' for lines left unchanged.
    """
    store = Store(spark, data_dir, store_dir)
    merge_revisions(store)
    sales = store.read("raw_sales")
    revised_keys = (
        sales_history.get_revised_keys(store.read(MERGED))
        if store.has(MERGED)
        else sales.limit(0)
    )
    return sales_history.with_revised_flag(
        sales, revised_keys.select(VOUCHER_KEY)
    ).selectExpr(
        *("account", "voucher_id", "sale_date", "voucher_type", "sku", "quantity"),
        "if(revised, 'feed', 'stored') as source",
    )


def merge_revisions(store: Store) -> None:
    """Merge the vouchers in new responses, rewriting only the affected date partitions."""
    new_files = read_new_files(store, "erp_responses", "merge_voucher_revisions")
    if new_files is None:
        return
    with store.change("merge_voucher_revisions") as change:
        change.marks.update(new_files.marks)
        latest = change.append(MERGED, _get_latest_versions(store, new_files.rows))
        revised_keys = sales_history.get_revised_keys(latest)
        partitions = sales_history.get_voucher_partitions(
            store.read("raw_sales"), revised_keys
        )
        affected = store.read("raw_sales", parts=partitions)
        unchanged = affected.join(revised_keys, BY_VOUCHER, "left_anti").select(
            affected.columns
        )
        change.replace_parts("raw_sales", unchanged, partitions)
        change.append("raw_sales", vouchers.sales_lines(latest))
        change.report["days_rewritten"] = len(partitions.values)


def _get_latest_versions(store: Store, responses: DataFrame) -> DataFrame:
    """Return the latest header and detail per voucher in ``responses``, including prior merges."""
    latest = vouchers.assemble_vouchers(
        vouchers.union_headers_and_details(responses), latest=True
    )
    if not store.has(MERGED):
        return latest
    latest = materialize(latest)
    previous = vouchers.prune_history(store.read(MERGED), latest).join(
        latest, BY_VOUCHER, "left_semi"
    )
    return vouchers.assemble_vouchers(stack([latest, previous]), latest=True)
