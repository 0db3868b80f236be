-- The rows of the newest purchase export.
SELECT * FROM invoice_exports
QUALIFY rank() OVER (ORDER BY file_created_at DESC, source_file DESC) = 1
