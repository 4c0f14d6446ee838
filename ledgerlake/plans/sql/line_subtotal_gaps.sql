-- uses: silver_documents, silver_document_lines
SELECT d.document_id, d.source_file_path, d.extracted_at, d.validation_status, d.subtotal,
       count(*) AS line_count, CAST(sum(l.line_amount) AS DECIMAL(28,2)) AS lines_total,
       CAST(d.subtotal - sum(l.line_amount) AS DECIMAL(28,2)) AS gap,
       coalesce(abs(d.subtotal - sum(l.line_amount)) <= 0.02, false) AS consistent
FROM silver_documents d JOIN silver_document_lines l ON l.header_row = d.header_row
GROUP BY d.header_row, d.document_id, d.source_file_path, d.extracted_at, d.validation_status, d.subtotal
