-- uses: silver_documents, silver_document_lines
-- Lines joined to every VALID header row with the same id (the join multiplies).
SELECT l.document_id, l.document_type, l.business_document_number, l.line_number, l.description,
       l.quantity, l.unit_price, l.line_amount, l.currency, l.line_validation_status
FROM silver_document_lines l
JOIN (SELECT document_id FROM silver_documents WHERE validation_status = 'VALID') v
  ON l.document_id = v.document_id
