"""Row factories and source table helpers. All names, codes and ERP responses are synthetic."""

import json
import os
from datetime import date, datetime, time, timedelta, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from sparestock.config import DEFAULT_AS_OF, IN_TRANSIT, WAREHOUSES
from sparestock.sources.schemas import SOURCE_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# IDs increase monotonically in row creation order.
_ids = count(1)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all source tables, empty unless rows are given."""
    for name in SOURCE_SCHEMAS:
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        append_source_file(str(data_dir), name, tables.pop(name, []))
    assert not tables, f"unknown tables: {[*tables]}"
    return str(data_dir)


def append_source_file(
    data_dir: str, name: str, rows: list[dict], days_old: int = 0
) -> None:
    """Atomically add a file to a source table, with the latest mtime unless ``days_old`` is set."""
    columns = (column.split() for column in SOURCE_SCHEMAS[name].split(","))
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    table_dir = Path(data_dir) / f"{name}.parquet"
    existing_mtimes = [path.stat().st_mtime for path in table_dir.iterdir()]
    temp_path = table_dir / "_draft"
    pq.write_table(pa.Table.from_pylist(rows, schema), temp_path)
    if existing_mtimes:
        mtime = max(existing_mtimes) + 1 - timedelta(days=days_old).total_seconds()
        os.utime(temp_path, (mtime, mtime))
    temp_path.rename(table_dir / f"part-{len(existing_mtimes)}.parquet")


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def day(offset: int = 0) -> date:
    """Return the default business date shifted by ``offset`` days."""
    return DEFAULT_AS_OF + timedelta(days=offset)


def at(on: date, hour: int = 8) -> datetime:
    return datetime.combine(on, time(hour), timezone.utc)


def sale(sku, on, quantity, **other) -> dict:
    voucher = {"account": "shop", "voucher_id": next(_ids), "voucher_type": "FCA"}
    return {
        **voucher,
        "is_quote": False,
        "sale_date": on,
        "sku": sku,
        "quantity": quantity,
    } | other


def credit_note(sku, on, quantity, **other) -> dict:
    voucher = {"account": "shop", "voucher_id": next(_ids), "voucher_type": "NCA"}
    return {**voucher, "return_date": on, "sku": sku, "quantity": quantity} | other


def stock(sku, available, on=DEFAULT_AS_OF, warehouse_id=11, **other) -> dict:
    location = {
        "account": "shop",
        "warehouse_id": warehouse_id,
        "warehouse": WAREHOUSES[warehouse_id],
    }
    levels = {"on_hand": available, "reserved": 0, "available": available}
    return {
        "snapshot_date": on,
        "synced_at": at(on),
        **location,
        "sku": sku,
        **levels,
    } | other


def product(sku, **other) -> dict:
    defaults = {
        "kind": "Producto",
        "state": "Activo",
        "supplier": "Acme",
        "supplier_id": "1",
    }
    return {"row_id": next(_ids), "sku": sku, **defaults} | other


def terms(supplier_id, lead_days, safety_days, **other) -> dict:
    days = {"lead_days": lead_days, "safety_days": safety_days}
    return {"row_id": next(_ids), "supplier_id": supplier_id, **days} | other


def bundle_component(bundle_sku, component_sku, units=1) -> dict:
    return {
        "bundle_sku": bundle_sku,
        "component_sku": component_sku,
        "units_per_bundle": units,
    }


def order(order_id, state=IN_TRANSIT, **other) -> dict:
    defaults = {"supplier": "Acme", "order_date": day(-30), "eta": day(5)}
    return {
        "row_id": next(_ids),
        "order_id": order_id,
        "state": state,
        **defaults,
    } | other


def line(order_id, sku, ordered, received=0, **other) -> dict:
    units = {"ordered": ordered, "received": received}
    return {"line_id": next(_ids), "order_id": order_id, "sku": sku, **units} | other


def order_command(action, order_id=None, sku=None, quantity=None, **other) -> dict:
    command = {"command_id": next(_ids), "issued_at": at(day()), "action": action}
    return {**command, "order_id": order_id, "sku": sku, "quantity": quantity} | other


def invoice(number, supplier="Acme", **other) -> dict:
    file_metadata = {"source_file": "july.csv", "file_created_at": at(day(), 7)}
    defaults = {"doc_type": "FCA", "warehouse": "CENTRO"}
    return {
        **file_metadata,
        "invoice_number": number,
        "supplier": supplier,
        **defaults,
    } | other


def ledger_entry(number, supplier="Acme", **other) -> dict:
    defaults = {"processed_on": day(-1), "source_file": "june.csv"}
    return {"invoice_number": number, "supplier": supplier, **defaults} | other


def erp_response(feed, body, **other) -> dict:
    """Build an ERP response row. Dict bodies are serialized to JSON; others are stored as is."""
    text = json.dumps(body) if isinstance(body, dict) else body
    run_metadata = {"account": "shop", "run_at": at(day(1))}
    return {
        "response_id": next(_ids),
        "feed": feed,
        **run_metadata,
        "body": text,
    } | other


def listing(voucher_id, voucher_type="FCA", **other) -> dict:
    return {
        "Id": voucher_id,
        "TipoFc": voucher_type,
        "FechaEmision": f"{day()}T10:00:00",
    } | other


def voucher_page(*listings, **other) -> dict:
    return erp_response("voucher_page", {"Items": listings}, **{"page": 1, **other})


def voucher_detail(voucher_id, *items, **other) -> dict:
    """Build a voucher detail response from (code, quantity) tuples."""
    body = {
        "Items": [{"Codigo": code, "Cantidad": quantity} for code, quantity in items]
    }
    return erp_response("voucher_detail", body, request_id=str(voucher_id), **other)


def stock_page(warehouse_id, *items, **other) -> dict:
    """Build a stock page response from (code, on hand, reserved, available) tuples."""
    fields = ("Codigo", "StockActual", "StockReservado", "StockConReservas")
    body = {"Items": [dict(zip(fields, item)) for item in items]}
    return erp_response(
        "stock_page", body, **{"request_id": str(warehouse_id), "page": 0, **other}
    )
