"""Row-by-row Python reference implementation of the order book, to verify the set-based jobs."""

import math
from collections import Counter
from datetime import date, timedelta

from sparestock.config import (
    IN_TRANSIT,
    NON_DELIVERY_TYPES,
    OPEN_STATES,
    PARTLY_RECEIVED,
    RECEIVED,
    WAREHOUSES,
)


def key(text: str | None) -> str | None:
    return None if text is None else text.strip().upper()


class OrderBook:
    """In-memory order headers (keyed by order ID), order lines and invoice ledger."""

    def __init__(self, tables: dict[str, list[dict]]):
        self.tables = tables
        orders = sorted(tables["purchase_orders"], key=lambda row: row["row_id"])
        self.headers = {
            row["order_id"]: dict(row) for row in orders if row["order_id"] is not None
        }
        self.lines = [dict(row) for row in tables["po_lines"]]
        ledger = tables.get("invoice_ledger", [])
        self.ledger = {(row["invoice_number"], row["supplier"]) for row in ledger}

    def line_states(self, *extra_columns: str) -> list[tuple]:
        return [
            (
                *(
                    line[name]
                    for name in ("line_id", "order_id", "sku", "ordered", "received")
                ),
                self.headers.get(line["order_id"], {}).get("state"),
                *map(line.get, extra_columns),
            )
            for line in self.lines
        ]

    def apply_commands(self) -> None:
        commands = {row["command_id"]: row for row in self.tables["order_commands"]}
        for _, command in sorted(commands.items()):
            order_id, action = command["order_id"], command["action"]
            if action == "delete" and order_id is not None:
                self.headers.pop(order_id, None)
                self.lines = [
                    line for line in self.lines if line["order_id"] != order_id
                ]
            elif order_id not in self.headers:
                continue
            elif action == "set_state" and command["new_state"] in (
                RECEIVED,
                IN_TRANSIT,
            ):
                self._set_state(order_id, command["new_state"])
            elif action == "receive" and self.headers[order_id]["state"] in OPEN_STATES:
                self._receive(order_id, key(command["sku"]), command["quantity"])

    def detect_receipts(self) -> None:
        for snapshot_date in sorted(
            {row["snapshot_date"] for row in self.tables["stock_snapshots"]}
        )[1:]:
            self.detect_on(snapshot_date)

    def detect_on(self, snapshot_date: date) -> Counter:
        """Compare a snapshot with the previous one and return the units credited per SKU."""
        dates = {row["snapshot_date"] for row in self.tables["stock_snapshots"]}
        prev_date = max(day for day in dates if day < snapshot_date)
        increases = self._increases(prev_date, snapshot_date)
        invoices = self._new_invoices(snapshot_date)
        credited = (
            self._credit(snapshot_date, increases, invoices)
            if increases or invoices
            else Counter()
        )
        if credited:
            self.ledger |= invoices
        return credited

    def _of(self, order_id: str) -> list[dict]:
        return [line for line in self.lines if line["order_id"] == order_id]

    def _units(self, order_id: str, column: str) -> int:
        return sum(line[column] or 0 for line in self._of(order_id))

    def _is_filled(self, order_id: str) -> bool:
        return 100 * self._units(order_id, "received") >= 95 * self._units(
            order_id, "ordered"
        )

    def _set_state(self, order_id: str, state: str) -> None:
        self.headers[order_id]["state"] = state
        if state == RECEIVED:
            for line in self._of(order_id):
                line["received"] = line["ordered"]

    def _receive(self, order_id: str, sku: str | None, quantity: int | None) -> None:
        lines = [line for line in self._of(order_id) if key(line["sku"]) == sku]
        if sku is None or quantity is None or quantity < 0 or not lines:
            return
        for line in lines:
            line["received"] = (line["received"] or 0) + quantity
        self.headers[order_id]["state"] = (
            RECEIVED if self._is_filled(order_id) else PARTLY_RECEIVED
        )

    def _increases(self, prev_date: date, snapshot_date: date) -> dict[str, float]:
        gross, returned = Counter(), Counter()
        for row in self.tables["stock_snapshots"]:
            sign = {snapshot_date: 1, prev_date: -1}.get(row["snapshot_date"], 0)
            gross[key(row["sku"])] += sign * (row["available"] or 0)
        for row in self.tables["raw_returns"]:
            if row["return_date"] == snapshot_date - timedelta(days=1):
                returned[key(row["sku"])] += row["quantity"] or 0
        net = {sku: units - returned[sku] for sku, units in gross.items() if units > 0}
        return {
            sku: units for sku, units in net.items() if units > 0 and sku is not None
        }

    def _new_invoices(self, snapshot_date: date) -> set[tuple[str, str]]:
        rows = [
            r
            for r in self.tables["invoice_exports"]
            if r["file_created_at"].date() <= snapshot_date
        ]
        latest_export = max(
            ((row["file_created_at"], row["source_file"]) for row in rows), default=None
        )
        return {
            ((row["invoice_number"] or "").strip(), (row["supplier"] or "").strip())
            for row in rows
            if (row["file_created_at"], row["source_file"]) == latest_export
            and key(row["warehouse"]) in WAREHOUSES.values()
            and row.get("category") is None
            and row["doc_type"] not in NON_DELIVERY_TYPES
        } - self.ledger

    def _queue(self, snapshot_date: date, suppliers: set[str]) -> list[dict]:
        open_orders = [
            header
            for header in self.headers.values()
            if header["state"] in OPEN_STATES
            and (header["order_date"] or date.min) <= snapshot_date
            and (not suppliers or key(header["supplier"]) in suppliers)
        ]
        open_orders.sort(
            key=lambda header: (header["order_date"] or date.min, header["order_id"])
        )
        lines = (
            line for header in open_orders for line in self._of(header["order_id"])
        )
        return [line for line in lines if line["sku"] is not None]

    def _credit(
        self, snapshot_date: date, increases: dict[str, float], invoices: set
    ) -> Counter:
        credited = Counter()
        remaining = {sku: math.floor(units) for sku, units in increases.items()}
        updated_order_ids = set()
        for line in self._queue(
            snapshot_date, {key(supplier) for _, supplier in invoices}
        ):
            sku, ordered, received = (
                key(line["sku"]),
                line["ordered"] or 0,
                line["received"] or 0,
            )
            credit = min(
                remaining.setdefault(sku, 0 if increases else ordered),
                ordered - received,
            )
            if credit > 0:
                remaining[sku] -= credit
                line.update(received=received + credit, last_credit_on=snapshot_date)
                line["credited"] = line.get("credited", 0) + credit
                credited[sku] += credit
                updated_order_ids.add(line["order_id"])
        for order_id in updated_order_ids:
            should_close = self._units(order_id, "ordered") != 0 and self._is_filled(
                order_id
            )
            self._set_state(order_id, RECEIVED if should_close else IN_TRANSIT)
        return credited
