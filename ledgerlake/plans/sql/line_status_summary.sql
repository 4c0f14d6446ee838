-- uses: silver_documents, silver_document_lines
SELECT d.validation_status, l.line_validation_status, count(*) AS lines,
       CAST(sum(l.line_amount) AS DECIMAL(28,2)) AS line_amount
FROM silver_document_lines l JOIN silver_documents d ON l.header_row = d.header_row
GROUP BY 1, 2
