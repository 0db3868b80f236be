"""Business rule constants and the status values stored in tables."""

from datetime import date, time, timezone

# Default business date for jobs, and the scheduled time of the daily run.
DEFAULT_AS_OF = date(2026, 7, 15)
DAILY_RUN_TIME = time(8, 0, tzinfo=timezone.utc)

# Warehouses whose stock is synchronized and whose invoices count as deliveries.
WAREHOUSES = {11: "CENTRO", 12: "ONLINE", 13: "NORTE", 14: "ADUANA"}

# Purchase plan.
DEMAND_DAYS = 90
HISTORY_MONTHS = 24
HORIZON_MONTHS = 12
VAT_FACTOR = 1.21

# Traffic-light status: unknown-supplier defaults, review period, and days of cover at zero demand.
DEFAULT_LEAD_DAYS = 30
DEFAULT_SAFETY_DAYS = 15
REVIEW_DAYS = 30
UNLIMITED_COVER_DAYS = 999

# Purchase orders.
FILL_PERCENT = 95
DEFAULT_ETA_DAYS = 15
ORDER_PREFIX_LENGTH = 10
LINE_NAME_LENGTH = 80
LEDGER_NOTE_LENGTH = 200

# Order states.
IN_TRANSIT = "En camino"
PARTLY_RECEIVED = "Recibido parcial"
RECEIVED = "Recibido"
OPEN_STATES = (IN_TRANSIT, PARTLY_RECEIVED)

# Placeholders for "all values" and for a product without a supplier.
ALL = "TODOS"
NO_SUPPLIER = "SIN PROVEEDOR"

# ERP codes: void voucher states, and purchase document types that are not deliveries.
VOID_STATES = ("ANULADO", "CANCELADO", "RECHAZADO")
NON_DELIVERY_TYPES = ("NCA", "NDA", "NCT", "NCC", "NCB")
ERP_PAGE_SIZE = 50
