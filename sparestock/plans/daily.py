"""Multi-stage pipelines that run against a single store.

A failed stage aborts the remaining stages, and each outcome is recorded in the store's history.
All stages are idempotent, so a failed run can simply be restarted.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from sparestock.config import DEFAULT_AS_OF
from sparestock.functions.numbers import settled, total
from sparestock.operators.catalog import with_on_order
from sparestock.operators.orders import on_order_units, get_latest_order_headers
from sparestock.operators.vouchers import RETURN, SALE
from sparestock.plans import ingest
from sparestock.plans.models import Models
from sparestock.plans.orders import apply_in_order, place_orders, read_order_book
from sparestock.plans.planning import publish_models
from sparestock.plans.quality import DataTestFailure, require_no_nulls
from sparestock.plans.receipts import detect_receipts, read_credits
from sparestock.sources.scratch import materialize
from sparestock.sources.store import Store
from sparestock.sources.tables import create_empty_df

log = logging.getLogger(__name__)

RESULT_SCHEMA = """
    sku string, supplier string, stock double, units_90d double, units_to_order bigint,
    status string, on_order bigint"""

# The columns compared in a restatement, and the labels of the two plan versions being compared.
RESTATED = ("units_90d", "units_to_order", "status")
PLANS = ("before", "after")


def daily_run(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_at: datetime | None = None,
    exports_dir: str | None = None,
    strict: bool = False,
    warehouses: dict | None = None,
) -> DataFrame:
    """Run the daily pipeline for the latest extraction date and return the new purchase plan.

    The stages test sources, ingest, build models, test models and detect receipts. A failed data
    test returns an empty DataFrame, or raises if ``strict``. See ``sync_stock`` for ``warehouses``.
    """
    store = Store(spark, data_dir, store_dir)
    empty_plan = create_empty_df(spark, RESULT_SCHEMA)
    try:
        _run_stages(store, run_at, exports_dir, warehouses)
    except DataTestFailure as failure:
        if strict:
            raise
        log.error("the daily run stopped: %s", failure)
        return empty_plan
    on_order = on_order_units(read_order_book(store))
    return with_on_order(store.read("purchase_plan"), on_order).select(
        empty_plan.columns
    )


def _run_stages(
    store: Store,
    run_at: datetime | None,
    exports_dir: str | None,
    warehouses: dict | None,
) -> None:
    as_of = _resolve_extraction_date(store, run_at)
    stage = partial(_track_stage, store, "daily_run")
    with stage("test_sources"):
        require_no_nulls(Models(store, as_of))
    with stage("ingest_sales"):
        sales, _ = ingest.load_sales_and_orphans(store, as_of)
    with stage("ingest_returns"):
        returns = ingest.load_new_vouchers(store, RETURN)
    with stage("sync_stock"):
        ingest.load_stock(store, warehouses)
    models = Models(store, as_of, run_at)
    with stage("build_models"):
        publish_models(models)
    with stage("test_models"):
        require_no_nulls(models, (sales, returns))
    with stage("reconcile_receipts"):
        detect_receipts(store, as_of, exports_dir)


def purchasing_day(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    exports_dir: str | None = None,
) -> DataFrame:
    """Detect receipts, create orders from picks, apply other buyer commands and return all orders.

    Each order includes its original state in the source table, a ``created`` flag if it was added
    since, and the units credited to it by receipt detection on ``as_of``.
    """
    store = Store(spark, data_dir, store_dir)
    stage = partial(_track_stage, store, "purchasing_day")
    with stage("reconcile_receipts"):
        detect_receipts(store, as_of, exports_dir)
    with stage("create_orders"):
        place_orders(store, as_of)
    with stage("apply_commands"):
        apply_in_order(store, store.read("order_commands"))

    book = read_order_book(store)
    source_headers = get_latest_order_headers(store.read("purchase_orders", version=0))
    units_by_order = book.lines.groupBy("order_id").agg(
        F.sum("ordered").alias("ordered_units"),
        F.sum("received").alias("received_units"),
    )
    credits = read_credits(store).filter(col("day") == as_of)
    return (
        get_latest_order_headers(book.orders)
        .join(
            source_headers.selectExpr("order_id", "struct(state) as given"),
            "order_id",
            "left",
        )
        .join(units_by_order, "order_id", "left")
        .join(
            credits.groupBy("order_id").agg(total("credit").alias("credit")),
            "order_id",
            "left",
        )
        .selectExpr(
            *("order_id", "supplier", "eta", "given is null as created"),
            *(
                "given.state as state_before",
                "state",
                "ordered_units",
                "received_units",
            ),
            "ifnull(credit, 0) as detected_units",
        )
    )


def restate_sales_and_plan(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Restate the sales history, republish the marts and return the changed order suggestions.

    New sales and stock are loaded first, so the two plans differ only by voided, edited or
    duplicate vouchers. ``value_change`` is the change in units to order, valued at net cost.
    """
    store = Store(spark, data_dir, store_dir)
    as_of = _resolve_extraction_date(store, run_at)
    stage = partial(_track_stage, store, "restate_sales_and_plan")
    comparison_struct = struct(*RESTATED)
    with stage("ingest_sales"):
        ingest.load_new_vouchers(store, SALE)
    with stage("sync_stock"):
        ingest.load_stock(store)
    with stage("purchase_plan"):
        snapshot = Models(store, as_of).located_snapshot()
        plan = Models(store, as_of).on_snapshot(snapshot).plan
        plan_before = materialize(plan.select("sku", comparison_struct.alias("before")))
    with stage("merge_voucher_revisions"):
        ingest.merge_revisions(store)
    with stage("repair_sales_history"):
        ingest.deduplicate_sales_history(store)
    with stage("build_models"):
        publish_models(Models(store, as_of, run_at).on_snapshot(snapshot))

    plans = (
        store.read("purchase_plan")
        .withColumn("after", comparison_struct)
        .join(plan_before, "sku")
    )
    before_col, after_col = (
        col(p).withField("units_90d", settled(f"{p}.units_90d")) for p in PLANS
    )
    return plans.filter(before_col != after_col).selectExpr(
        "sku",
        "supplier",
        *(f"{p}.{col_name} as {col_name}_{p}" for col_name in RESTATED for p in PLANS),
        "(ifnull(after.units_to_order, 0) - ifnull(before.units_to_order, 0)) * net_cost"
        " as value_change",
    )


def _resolve_extraction_date(store: Store, run_at: datetime | None) -> date:
    return ingest.get_latest_run_date(store) or (
        run_at.date() if run_at else DEFAULT_AS_OF
    )


@contextmanager
def _track_stage(store: Store, run: str, name: str) -> Iterator[None]:
    """Record the wrapped stage's success or failure in the store's history."""
    outcome = {"outcome": "succeeded"}
    try:
        yield
    except BaseException as error:
        outcome = {"outcome": "failed", "error": f"{type(error).__name__}: {error}"}
        raise
    finally:
        with store.change(run) as change:
            change.report.update(stage=name, **outcome)
