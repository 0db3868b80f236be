-- Goods invoices of the newest export that are not in the ledger.
-- uses: newest_export
SELECT *
FROM (
    SELECT coalesce(stripped(e.invoice_number), '') AS invoice_number,
        coalesce(stripped(e.supplier), '') AS supplier, source_file, count(*) AS export_rows
    FROM newest_export e
    WHERE text_key(warehouse) IN ('CENTRO', 'ONLINE', 'NORTE', 'ADUANA') AND category IS NULL
        AND (doc_type IS NULL OR doc_type NOT IN ('NCA', 'NDA', 'NCT', 'NCC', 'NCB'))
    GROUP BY 1, 2, 3)
ANTI JOIN invoice_ledger USING (invoice_number, supplier)
