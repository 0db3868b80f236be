"""Jobs that run data quality checks and reconcile the row counts of a load."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sparestock.config import DEFAULT_AS_OF
from sparestock.operators import invoices, quality, stock_feed, vouchers
from sparestock.operators.keys import stack
from sparestock.operators.staging import CLEAN_RETURN, CLEAN_SALE, CLEAN_STOCK
from sparestock.parallel import run_concurrently
from sparestock.plans.ingest import LOAD_TARGETS
from sparestock.plans.models import Models
from sparestock.plans.orders import read_order_book
from sparestock.sources import erp
from sparestock.sources.scratch import checkpoint_rows, materialize
from sparestock.sources.store import Store

# Maps each load step to its (input, output) DataFrames.
Steps = dict[str, tuple[DataFrame, DataFrame]]


class DataTestFailure(Exception):
    """Raised when a cleaned table has nulls in a column that downstream stages require."""


def not_null_report(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    strict: bool = False,
) -> DataFrame:
    """Run the seven not-null tests on the cleaned tables.

    Results are reported in the ``passed`` column. With ``strict``, a failure raises
    ``DataTestFailure`` so that downstream stages do not run.
    """
    models = Models.open(spark, data_dir, store_dir, as_of)
    if strict:
        require_no_nulls(models)
    return _run_not_null_tests(models)


def require_no_nulls(
    models: Models, facts: tuple[DataFrame, DataFrame] | None = None
) -> None:
    """Raise ``DataTestFailure`` listing the affected columns if any not-null test fails.

    If the history is already validated, pass only the new sales and returns as ``facts``.
    """
    failures = _run_not_null_tests(models, facts).filter("not passed").collect()
    if failures:
        messages = (
            f"{row.model}.{row.column_name} has {row.failing_rows} nulls"
            for row in failures
        )
        raise DataTestFailure(", ".join(messages))


def _run_not_null_tests(
    models: Models, facts: tuple[DataFrame, DataFrame] | None = None
) -> DataFrame:
    sales, returns = facts or (models.sales, models.store.read("raw_returns"))
    test_specs = [
        ("clean_sales", sales, CLEAN_SALE, ["voucher_id", "sku", "quantity"]),
        ("clean_stock", models.snapshot, CLEAN_STOCK, ["sku", "available"]),
        ("clean_returns", returns, CLEAN_RETURN, ["sku", "quantity"]),
    ]
    return stack(quality.not_null_report(*spec) for spec in test_specs)


def batch_counts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Dry-run the pending load and count the rows that each step reads, keeps and drops."""
    store = Store(spark, data_dir, store_dir)
    responses = store.read("erp_responses")
    batch, items, status_counts_steps = run_concurrently(
        spark,
        lambda: materialize(
            vouchers.assemble_vouchers(vouchers.union_headers_and_details(responses))
        ),
        lambda: checkpoint_rows(stock_feed.stock_items(responses)),
        lambda: _invoice_steps(store),
    )
    verdict_counts = materialize(stock_feed.count_verdicts(items))
    steps = {
        "responses": (
            responses,
            _filter_readable_responses(responses, batch, verdict_counts),
        ),
        **_voucher_steps(store, batch),
        **_stock_steps(items, verdict_counts),
        **status_counts_steps,
    }
    return quality.batch_counts(steps)


def _filter_readable_responses(
    responses: DataFrame, batch: DataFrame, verdict_counts: DataFrame
) -> DataFrame:
    """Return signed counts (total minus malformed responses) to avoid parsing any body twice."""
    other_feeds = erp.parse_bodies(
        responses.filter(~col("feed").isin(*erp.FEED_SCHEMAS))
    )
    malformed_pages = verdict_counts.filter(
        col("verdict") == stock_feed.UNREADABLE_PAGE
    )
    return stack(
        [
            responses.selectExpr("1L as count"),
            batch.selectExpr("-unreadable as count"),
            malformed_pages.selectExpr("-count as count"),
            other_feeds.filter("doc is null").selectExpr("-1L as count"),
        ]
    )


def _voucher_steps(store: Store, batch: DataFrame) -> Steps:
    steps = {
        "listings": (
            batch.selectExpr("listings as count"),
            batch.filter("header is not null"),
        )
    }
    for kind, (table, build_lines) in LOAD_TARGETS.items():
        new_vouchers = vouchers.filter_new_vouchers(
            vouchers.complete(batch, kind), store.read(table)
        )
        steps[f"{kind}_vouchers"] = (vouchers.filter_by_kind(batch, kind), new_vouchers)
        steps[f"{kind}_items"] = (
            new_vouchers.selectExpr("size(detail.items) as count"),
            build_lines(new_vouchers),
        )
    return steps


def _stock_steps(items: DataFrame, verdict_counts: DataFrame) -> Steps:
    page_verdicts = [stock_feed.UNREADABLE_PAGE, stock_feed.EMPTY_PAGE]
    snapshots = stock_feed.build_daily_snapshots(
        stock_feed.filter_enabled_warehouses(items), verdict_counts
    )
    return {
        "stock_items": (
            verdict_counts.filter(~col("verdict").isin(page_verdicts)),
            snapshots,
        )
    }


def _invoice_steps(store: Store) -> Steps:
    export = invoices.get_latest_export_rows(store.read("invoice_exports"))
    goods_invoices = invoices.get_goods_invoices(export)
    ledger = store.read("invoice_ledger")
    return {
        "invoices": (
            export,
            invoices.filter_unprocessed_invoices(goods_invoices, ledger),
        )
    }


def download_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find paginated downloads with missing pages before partial stock or sales data is used."""
    return quality.check_download_completeness(
        Store(spark, data_dir).read("erp_responses")
    )


def snapshot_health(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Find missing, stale and truncated stock syncs, and recoveries that look like deliveries."""
    return quality.check_snapshot_health(
        Store(spark, data_dir, store_dir).read("stock_snapshots"), as_of
    )


def order_book_audit(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List purchase orders with inconsistent state, dates or totals."""
    return quality.audit_order_book(read_order_book(Store(spark, data_dir, store_dir)))


def master_data_audit(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List duplicate keys and orphaned references in the manually maintained tables."""
    store = Store(spark, data_dir, store_dir)
    return quality.audit_master_data(
        products=store.read("products"),
        supplier_terms=store.read("supplier_terms"),
        bundles=store.read("bundles"),
        snapshots=store.read("stock_snapshots"),
        orders=store.read("purchase_orders"),
        lines=store.read("po_lines"),
    )
