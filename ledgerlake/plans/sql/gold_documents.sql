-- uses: silver_documents
-- Valid headers, every scalar column.
SELECT * EXCLUDE (line_items_json, header_row, payload_text) FROM silver_documents WHERE validation_status = 'VALID'
