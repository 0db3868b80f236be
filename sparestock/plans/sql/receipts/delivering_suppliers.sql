-- New invoices per supplier key.
-- uses: unprocessed_invoices
SELECT text_key(i.supplier) AS supplier, count(*) AS invoices FROM unprocessed_invoices i GROUP BY 1
