"""Incremental ingestion of sales and returns from a stream of ERP responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sparestock.operators.keys import stack
from sparestock.operators.vouchers import VOUCHER_KEY
from sparestock.plans.ingest import (
    LOAD_TARGETS,
    load_vouchers,
    read_loaded_lines,
    assemble_pending_vouchers,
)
from sparestock.sources.store import Store
from sparestock.streaming.runner import (
    DEFAULT_BATCH_CONFIG,
    Pace,
    read_source_stream,
    run_stream,
)


def incremental_ingest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = DEFAULT_BATCH_CONFIG,
) -> DataFrame:
    """Load each voucher once, when its header and detail have arrived, and return all loaded lines.

    Unmatched headers and details stay pending indefinitely. Each account's responses must arrive
    in ID order.
    """
    store = Store(spark, data_dir, store_dir)
    run_stream(
        store,
        "incremental_ingest",
        read_source_stream(store, "erp_responses", pace),
        _load,
        pace,
    )
    date_renames = {"sale_date": "voucher_date", "return_date": "voucher_date"}
    loaded_lines = stack(
        read_loaded_lines(store, kind)
        .withColumnsRenamed(date_renames)
        .withColumn("kind", lit(kind))
        for kind in LOAD_TARGETS
    )
    return loaded_lines.select(
        "kind", "voucher_date", *VOUCHER_KEY, "voucher_type", "sku", "quantity"
    )


def _load(store: Store, responses: DataFrame) -> None:
    with store.change("incremental_ingest") as change:
        load_vouchers(
            store, change, assemble_pending_vouchers(store, responses), [*LOAD_TARGETS]
        )
