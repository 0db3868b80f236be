"""Generate small random source tables with frequent nulls, duplicates, ties and key collisions.

All data is synthetic, including the deliberately malformed ERP responses.
"""

import json
from random import Random

from sparestock.config import IN_TRANSIT, PARTLY_RECEIVED, RECEIVED, WAREHOUSES
from tests import tables as rows
from tests.tables import at, day

SKUS = [f"P-{n}" for n in range(30)] + ["", "Ñ-1", "O'X", "P 1", "😀", "Ｚ"]
SUPPLIERS = [
    "Acme",
    " acme ",
    "ACME",
    "O'Neil & Cía.",
    "Frío Ñandú SA 1",
    "Frío Ñandú SA 2",
    "-",
]
ORDER_STATES = [IN_TRANSIT, IN_TRANSIT, PARTLY_RECEIVED, RECEIVED, "en camino"]
ORDER_IDS = [f"OC-{n}" for n in range(40)] + [
    "",
    "OC-20260715-ACME",
    "OC-20260715-ACME-3",
]
ACCOUNTS = ["north", "south"]
RAW_NUMERIC_VALUES = [1, 2, 2.5, "3", "0.5", "1e1", 0, 0, -2, "2,5", "", True, None]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "<html></html>",
    "[]",
    "null",
    '{"Items": []} x',
    "{}{}",
    "{'a':1}",
]


class _Dice(Random):
    def maybe(self, value, null_probability: float = 0.1):
        return None if self.random() < null_probability else value

    def any_of(self, *values):
        return self.maybe(self.choice(values))

    def sku(self, hot: float = 0.25) -> str | None:
        code = SKUS[0] if self.random() < hot else self.choice(SKUS)
        variants = [code, code, code.lower(), f" {code}\t", f"{code}\xa0"]
        return self.maybe(self.choice(variants), 0.04)

    def with_copies(self, table: list[dict]) -> list[dict]:
        return self.sample(table + table[::8], len(table) + len(table[::8]))


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = _Dice(seed)
    return {
        **_generate_sales_history(rng),
        **_generate_master_data(rng),
        **_generate_purchasing_tables(rng),
        "stock_snapshots": _snapshots(rng),
        "erp_responses": _generate_erp_responses(rng),
    }


def _generate_sales_history(rng: _Dice) -> dict[str, list[dict]]:
    def random_date():
        boundary_offsets = [-1, 0, -89, -90, -91, -365, -729, -730, -731, -735]
        offsets = [
            rng.randint(-800, 30),
            -rng.randint(0, 99),
            rng.choice(boundary_offsets),
        ]
        return rng.any_of(*map(day, offsets))

    def random_quantity():
        return rng.any_of(1, 1, 1, 2, 3, 0.5, 2.25, 0, -1, -4, rng.choice([5, 200]))

    sales = [
        rows.sale(
            rng.choice(["P-", "P-100", "Q-1"]) if rng.random() < 0.02 else rng.sku(),
            random_date(),
            random_quantity(),
            account=rng.choice(ACCOUNTS),
            voucher_id=rng.maybe(rng.randint(1, 60)),
            is_quote=rng.any_of(False, False, False, False, True),
            origin=rng.any_of("web", "counter", "", "TODOS"),
        )
        for _ in range(1500)
    ]
    returns = [
        rows.credit_note(
            rng.sku(),
            random_date(),
            random_quantity(),
            account="north",
            voucher_id=rng.randint(1, 65),
        )
        for _ in range(150)
    ]
    return {
        "raw_sales": rng.with_copies(sales),
        "raw_returns": rng.with_copies(returns),
    }


def _generate_master_data(rng: _Dice) -> dict[str, list[dict]]:
    def random_supplier_id():
        return rng.maybe(f"{rng.randint(1, 9)}{rng.choice(['', '', '.0'])}")

    products = [
        rows.product(
            rng.sku(hot=0),
            kind=rng.any_of(*["Producto"] * 9, "Combo"),
            state=rng.choice([*["Activo"] * 9, "activo"]),
            product_name=rng.any_of(
                "Hose 3/8\" d'or", "Valve " + "x'" * 90, " ", "Pump"
            ),
            cost=rng.any_of(0, 121, 1.81500, 7.77),
            price=rng.any_of(0, 10, 10, 2.5),
            category=rng.any_of("Cold", "Heat", "", "TODOS"),
            supplier=rng.any_of(*SUPPLIERS, "\t"),
            supplier_id=random_supplier_id(),
            ancestor_sku=rng.maybe(rng.sku(hot=0), 0.2),
        )
        for _ in range(90)
    ]
    terms = [
        rows.terms(
            random_supplier_id(),
            rng.any_of(0, 7, 16, 17, 45, 400, -60),
            rng.any_of(0, 0, 10, 30),
            supplier_name=rng.any_of(*SUPPLIERS),
        )
        for _ in range(16)
    ]
    bundles = [
        rows.bundle_component(
            rng.sku(hot=0), rng.sku(), rng.any_of(1, 2, 0.5, 3, 0, -1)
        )
        for _ in range(50)
    ]
    return {
        "products": products,
        "supplier_terms": terms,
        "bundles": rng.with_copies(bundles),
    }


def _snapshots(rng: _Dice) -> list[dict]:
    stock_keys = sorted(
        {
            (rng.choice(ACCOUNTS), rng.choice([*WAREHOUSES]), rng.sku(0.1))
            for _ in range(90)
        },
        key=str,
    )
    levels, snapshots = {}, []
    for offset in (-16, -15, -14, -7, -3, -2, 0, 2):
        for account, warehouse_id, sku in stock_keys:
            key = (account, warehouse_id, sku)
            if key not in levels or (offset != -2 and rng.random() < 0.4):
                on_hand = rng.any_of(0, 1, 4, 10, 2.5, -0.25, -1.5, 60)
                is_listed = rng.random() < 0.85
                levels[key] = is_listed and (
                    rng.any_of(on_hand, 3),
                    on_hand,
                    rng.any_of(0, 1),
                )
            if levels[key] and (offset, warehouse_id) != (-14, 12):
                available, on_hand, reserved = levels[key]
                overrides = {
                    "account": account,
                    "on_hand": on_hand,
                    "reserved": reserved,
                }
                snapshots.append(
                    rows.stock(sku, available, day(offset), warehouse_id, **overrides)
                )
    return snapshots


def _generate_purchasing_tables(rng: _Dice) -> dict[str, list[dict]]:
    orders = [
        rows.order(
            rng.any_of(*ORDER_IDS),
            rng.any_of(*ORDER_STATES),
            supplier=rng.any_of(*SUPPLIERS, ""),
            order_date=rng.any_of(
                day(-400), day(-40), day(-40), day(-5), day(), day(1)
            ),
            eta=rng.any_of(day(-20), day(), day(1), day(30), day(180), day(300)),
            total_units=rng.any_of(0, 10),
        )
        for _ in range(80)
    ]
    lines = [
        rows.line(
            rng.any_of(*ORDER_IDS),
            rng.sku(),
            rng.any_of(0, 1, 2, 5, 20),
            rng.any_of(0, 0, 0, 1, 2, 19),
            net_cost=rng.any_of(0, 2.5, 100),
        )
        for _ in range(150)
    ]
    commands = [
        rows.order_command(
            rng.choice(
                ["pick"] * 6 + ["receive"] * 16 + ["set_state"] * 7 + ["delete"]
            ),
            line["order_id"],
            rng.choice([line["sku"], line["sku"], rng.sku()]),
            rng.any_of(0, 1, 2, 9, -1),
            new_state=rng.any_of(*ORDER_STATES),
        )
        for line in rng.choices(lines, k=260)
    ]
    exports = {
        "z.csv": at(day(-15)),
        "m.csv": at(day(-3), 23),
        "a.csv": at(day()),
        "b": at(day()),
    }
    invoices = [
        rows.invoice(
            rng.any_of(*"12345", " 1 ", 'a,"b"\nc\\'),
            rng.any_of(*SUPPLIERS[:5]),
            source_file=name,
            file_created_at=created_at,
            doc_type=rng.any_of("FCA", "FCA", "nca", "NCA"),
            warehouse=rng.any_of("CENTRO", " norte ", "ONLINE", "SUR"),
            category=rng.choice([None] * 6 + [" ", "", "Rent"]),
        )
        for name, created_at in exports.items()
        for _ in range(25)
    ]
    ledger = [
        rows.ledger_entry(
            rng.any_of(*"123"),
            rng.any_of(*SUPPLIERS),
            processed_on=day(-rng.randint(0, 45)),
            orders_note=rng.maybe(", ".join(rng.sample(ORDER_IDS, rng.randint(0, 4)))),
        )
        for _ in range(16)
    ]
    return {
        "purchase_orders": orders,
        "po_lines": lines,
        "order_commands": rng.with_copies(commands),
        "invoice_exports": rng.with_copies(invoices),
        "invoice_ledger": rng.with_copies(ledger),
    }


def _generate_erp_responses(rng: _Dice) -> list[dict]:
    def voucher_page() -> tuple[dict, dict]:
        timestamps = [
            f"{day()}T23:30:00-03:00",
            f"{day(1)}",
            "2026-02-30T10:00",
            "15/07/2026",
            "",
        ]
        entries = [
            {
                "Id": rng.any_of(
                    voucher_id, voucher_id, voucher_id, str(voucher_id), "x", 1.5
                ),
                "TipoFc": rng.any_of(
                    "FCA", " fcb", "COT", "TK", "NDA", "NCA", "ncb ", "TKA", ""
                ),
                "Estado": rng.any_of(*["Emitido"] * 6, " anulado", "RECHAZADO"),
                "FechaEmision": rng.any_of(*timestamps),
                "FechaAlta": rng.any_of(*timestamps),
                "Numero": rng.any_of("0001-7", ""),
                "Origen": rng.any_of("web", ""),
            }
            for voucher_id in rng.choices(range(50, 90), k=rng.choice([0, 3, 8, 50]))
        ]
        return {"TotalItems": 9, "Items": entries}, {"page": rng.any_of(1, 1, 2, 4)}

    def voucher_detail() -> tuple[dict, dict]:
        items = [
            {
                "Codigo": rng.sku(),
                "Cantidad": rng.choice(RAW_NUMERIC_VALUES),
                "Nombre": rng.any_of(*"éb"),
            }
            for _ in range(rng.randint(0, 7))
        ]
        header = {
            "TipoFc": rng.any_of("", "cot", " COT", "FCB"),
            "Origen": rng.any_of("", "fair"),
        }
        return {**header, "Items": items}, {
            "request_id": rng.maybe(str(rng.randint(50, 90)))
        }

    def stock_page() -> tuple[dict, dict]:
        fields = ("StockActual", "StockReservado", "StockConReservas")
        items = [
            {
                "Codigo": rng.sku(),
                **{field: rng.choice(RAW_NUMERIC_VALUES) for field in fields},
            }
            for _ in range(rng.randint(0, 12))
        ]
        request = {
            "request_id": rng.any_of("11", "11", "14", "19"),
            "page": rng.any_of(0, 0, 1, 3),
        }
        return {"Items": items, "Extra": {"Items": [1]}}, request

    responses = []
    for run_at in (at(day(1)), at(day(1), 15), at(day(2))):
        for feed in rng.choices(
            [voucher_page, voucher_detail, stock_page], [1, 7, 3], k=90
        ):
            payload, request = feed()
            text = json.dumps(
                {name: value for name, value in payload.items() if rng.maybe(True)}
            )
            body = rng.choice([text] * 10 + [text[:-1], rng.choice(MALFORMED_BODIES)])
            account = rng.choice(ACCOUNTS)
            responses.append(
                rows.erp_response(
                    feed.__name__, body, account=account, run_at=run_at, **request
                )
            )
    return responses + [
        rows.erp_response("health_check", body) for body in ("{}", "ok")
    ]
