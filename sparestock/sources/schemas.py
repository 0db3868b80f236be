"""Explicit schemas for the source tables. Schemas are never inferred from files."""

SOURCE_SCHEMAS = {
    "raw_sales": """
        sale_date date, account string, voucher_id bigint, voucher_number string,
        voucher_type string, is_quote boolean, origin string, sku string, product_name string,
        quantity double""",
    "raw_returns": """
        return_date date, account string, voucher_id bigint, voucher_type string, sku string,
        quantity double""",
    "stock_snapshots": """
        snapshot_date date, synced_at timestamp, account string, warehouse_id bigint,
        warehouse string, sku string, on_hand double, reserved double, available double""",
    "erp_responses": """
        response_id bigint, feed string, account string, run_at timestamp, request_id string,
        page int, body string""",
    "products": """
        row_id bigint, sku string, kind string, product_name string, state string, cost double,
        price double, listed_stock double, category string, subcategory string, supplier string,
        supplier_id string, planning_status string, ancestor_sku string""",
    "supplier_terms": """
        row_id bigint, supplier_id string, supplier_name string, lead_days bigint,
        safety_days bigint""",
    "bundles": """
        bundle_sku string, component_sku string, units_per_bundle double, state string,
        description string""",
    "purchase_orders": """
        row_id bigint, order_id string, supplier string, order_date date, eta date, state string,
        total_units bigint, notes string""",
    "po_lines": """
        line_id bigint, order_id string, sku string, product_name string, ordered bigint,
        received bigint, net_cost double""",
    "order_commands": """
        command_id bigint, issued_at timestamp, action string, order_id string, sku string,
        quantity bigint, new_state string""",
    "invoice_exports": """
        source_file string, file_created_at timestamp, invoice_number string, supplier string,
        doc_type string, warehouse string, category string""",
    "invoice_ledger": """
        invoice_number string, supplier string, processed_on date, source_file string,
        orders_note string""",
    "orphan_skus": """
        detected_on date, sku string, product_name string, account string, units_sold bigint""",
}

# The jobs populate these tables, so they do not exist in a new installation.
OPTIONAL_SOURCES = ("invoice_ledger", "orphan_skus")
