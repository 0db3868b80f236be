"""Retry queue for vouchers that must be refetched from the ERP."""

from pyspark.sql import DataFrame, SparkSession

from sparestock.operators import refetch, vouchers
from sparestock.operators.keys import stack
from sparestock.operators.vouchers import BY_VOUCHER, VOUCHER_KEY
from sparestock.parallel import run_concurrently
from sparestock.plans.ingest import LOAD_TARGETS
from sparestock.sources.arrivals import read_new_files
from sparestock.sources.scratch import materialize
from sparestock.sources.store import Store

# Tables for queued vouchers, their detail responses, and the keys of vouchers needing no refetch.
QUEUE = "refetch_queue"
QUARANTINE = "quarantined_responses"
CLEARED = "cleared_vouchers"


def refetch_queue(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Queue the vouchers that a load would silently drop, each with its failure reason.

    Their detail responses are stored unchanged in ``quarantined_responses``. Each run processes
    only those responses and new files. A voucher is removed from both tables once it is loadable.
    """
    store = Store(spark, data_dir, store_dir)
    empty_batch = store.read("erp_responses").limit(0), {}
    responses, marks = read_new_files(store, "erp_responses", QUEUE) or empty_batch
    headers = vouchers.listings(responses)
    details = refetch.filter_detail_responses(responses)
    if store.has(QUEUE):
        quarantined = store.read(QUARANTINE)
        headers = stack([headers, store.read(QUEUE)])
        details = stack(
            [quarantined, details.join(quarantined, "response_id", "left_anti")]
        )
    outcomes = materialize(refetch.summarize_fetch_outcomes(headers, details))
    if store.has(CLEARED):
        outcomes = materialize(
            vouchers.filter_new_vouchers(outcomes, store.read(CLEARED))
        )

    history_by_kind = {
        kind: store.read(table) for kind, (table, _) in LOAD_TARGETS.items()
    }
    with store.change("refetch_queue") as change:
        queue = change.replace(
            QUEUE, refetch.find_missing_vouchers(outcomes, history_by_kind)
        )
        cleared = outcomes.join(queue, BY_VOUCHER, "left_anti").select(VOUCHER_KEY)
        quarantined = details.join(queue, BY_VOUCHER, "left_semi").select(
            details.columns
        )
        run_concurrently(
            spark,
            lambda: change.append(CLEARED, cleared),
            lambda: change.replace(QUARANTINE, quarantined),
        )
        change.marks.update(marks)
    return queue.select(
        *VOUCHER_KEY,
        "header.kind",
        "header.voucher_date",
        "attempts",
        "last_attempt",
        "reason"
    )
