"""Jobs for supplier performance reporting and identity resolution."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sparestock.config import DEFAULT_AS_OF
from sparestock.operators import supplier_identity, suppliers
from sparestock.operators.supplier_identity import TERMS_TABLE, SOURCE_PRIORITY
from sparestock.plans.orders import read_order_book
from sparestock.plans.receipts import read_new_invoices
from sparestock.sources.scratch import materialize
from sparestock.sources.store import Store


def supplier_scorecard(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Rate suppliers by overdue orders, fill rate and outstanding value."""
    return suppliers.build_supplier_scorecard(
        read_order_book(Store(spark, data_dir, store_dir)), as_of
    )


def observed_lead_times(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compare actual lead times from the invoice ledger with promised lead times, per supplier."""
    store = Store(spark, data_dir, store_dir)
    ledger = store.read("invoice_ledger")
    orders = store.read("purchase_orders")
    return suppliers.calculate_observed_lead_times(ledger, orders)


def supplier_identity_resolution(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Map each supplier name in invoices, orders, master data and terms to a canonical identity."""
    return _resolve_identities(Store(spark, data_dir, store_dir))


def unmatched_invoices(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find new invoices that match no open order by supplier name, and suggest a likely order."""
    store = Store(spark, data_dir, store_dir)
    return supplier_identity.find_unmatched_invoices(
        read_new_invoices(store),
        store.read("purchase_orders"),
        materialize(_resolve_identities(store)),
    )


def _resolve_identities(store: Store) -> DataFrame:
    other_sources = {
        name: store.read(name) for name in SOURCE_PRIORITY if name != TERMS_TABLE
    }
    return supplier_identity.resolve_supplier_identities(
        store.read(TERMS_TABLE), other_sources
    )
