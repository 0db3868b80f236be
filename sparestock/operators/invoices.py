"""Supplier invoices used as evidence of goods receipt."""

from collections.abc import Iterable, Mapping
from datetime import date
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    dense_rank,
    isnull,
    lit,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
)

from sparestock.config import LEDGER_NOTE_LENGTH, NON_DELIVERY_TYPES, WAREHOUSES
from sparestock.functions.dates import utc_date
from sparestock.functions.text import null_to_empty, stripped, text_key
from sparestock.operators.skew import skew_aware_join

INVOICE_KEY = ["invoice_number", "supplier"]
NOTE_SEPARATOR = ", "


class Export(NamedTuple):
    """A purchase export file. Instances sort from oldest to newest."""

    created_on: date
    created_micros: int
    source_file: str

    def rows(self) -> Column:
        """Return a predicate that selects this export's rows and is pushed down to the scan."""
        created_at = timestamp_micros(lit(self.created_micros))
        return (col("file_created_at") == created_at) & (
            col("source_file") == self.source_file
        )


def get_daily_exports(exports: DataFrame) -> list[Export]:
    """Return each day's latest export, oldest first. Earlier same-day exports never take effect."""
    by_day = exports.groupBy(utc_date("file_created_at"))
    latest = by_day.agg(F.max(struct(unix_micros("file_created_at"), "source_file")))
    return sorted(Export(day, *export) for day, export in latest.collect())


def get_export_as_of(daily_exports: list[Export], as_of: date) -> Export | None:
    """Return the latest export created on or before ``as_of``, if any."""
    return max(
        (export for export in daily_exports if export.created_on <= as_of), default=None
    )


def filter_export_rows(exports: DataFrame, selected: Iterable[Export]) -> DataFrame:
    """Return the rows of the selected exports. Intended for a small number of exports."""
    return exports.filter(
        reduce(or_, (export.rows() for export in selected), lit(False))
    )


def get_latest_export_rows(exports: DataFrame) -> DataFrame:
    """Return the rows of the latest export."""
    return filter_export_rows(exports, get_daily_exports(exports)[-1:])


def get_goods_invoices(
    exports: DataFrame, warehouses: Mapping[int, str] = WAREHOUSES
) -> DataFrame:
    """Return one row per export and goods invoice, excluding expenses and credit or debit notes."""
    goods_rows = exports.filter(
        text_key("warehouse").isin(*warehouses.values())
        & isnull("category")
        & ~null_to_empty("doc_type").isin(*NON_DELIVERY_TYPES)
    )
    key_cols = [null_to_empty(stripped(name)).alias(name) for name in INVOICE_KEY]
    return goods_rows.groupBy(*key_cols, "source_file", "file_created_at").agg(
        count("*").alias("export_rows")
    )


def filter_unprocessed_invoices(invoices: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the invoices whose key has no exact match in the ledger."""
    return invoices.join(
        ledger.select(INVOICE_KEY).distinct(), INVOICE_KEY, "left_anti"
    )


def count_invoices_by_supplier(invoices: DataFrame) -> DataFrame:
    """Count invoices per ``supplier_key``."""
    by_supplier = invoices.groupBy(text_key("supplier").alias("supplier_key"))
    return by_supplier.agg(count("*").alias("invoices"))


def build_ledger_rows(invoices: DataFrame, credits: DataFrame) -> DataFrame:
    """Build ledger rows, noting the supplier's orders credited on each invoice's ``day``.

    The note has a length limit and every ID uses at least a separator, which bounds how many IDs
    can appear. Each task discards IDs beyond that bound before the shuffle.
    """
    key_cols = ["day", "supplier_key"]
    max_ids = LEDGER_NOTE_LENGTH // len(NOTE_SEPARATOR) + 1
    order_rank = dense_rank().over(Window.partitionBy(key_cols).orderBy("order_id"))
    order_ids = array_join(sort_array(collect_set("order_id")), NOTE_SEPARATOR)
    notes = (
        credits.select(*key_cols, "order_id")
        .distinct()
        .withColumn("place", order_rank)
        .filter(col("place") <= max_ids)
        .groupBy(key_cols)
        .agg(order_ids.substr(1, LEDGER_NOTE_LENGTH).alias("orders_note"))
    )
    return skew_aware_join(
        invoices.withColumn("supplier_key", text_key("supplier")), notes, key_cols
    ).select(
        *INVOICE_KEY,
        col("day").alias("processed_on"),
        "source_file",
        null_to_empty("orders_note").alias("orders_note"),
    )
