-- uses: silver_documents, silver_document_lines
SELECT lower(trim(l.description, ' ')) AS item_key, l.currency, count(*) AS line_rows,
       CAST(sum(l.quantity) AS DECIMAL(28,4)) AS total_quantity, CAST(sum(l.line_amount) AS DECIMAL(28,2)) AS total_amount,
       min(l.unit_price) AS min_unit_price, max(l.unit_price) AS max_unit_price
FROM silver_document_lines l JOIN silver_documents d ON l.header_row = d.header_row
WHERE d.validation_status = 'VALID' AND l.description IS NOT NULL
GROUP BY 1, 2
