-- The ledger rows that the day's detection adds.
-- uses: reconcile_receipts, order_headers, unprocessed_invoices
SELECT i.invoice_number, i.supplier, DATE '2026-07-15' AS processed_on, i.source_file,
    coalesce(left(n.ids, 200), '') AS orders_note
FROM unprocessed_invoices i
LEFT JOIN (
    SELECT text_key(supplier) AS supplier_key, string_agg(order_id, ', ' ORDER BY order_id) AS ids
    FROM order_headers
    SEMI JOIN reconcile_receipts USING (order_id)
    GROUP BY 1) n ON n.supplier_key = text_key(i.supplier)
WHERE EXISTS (FROM reconcile_receipts)
