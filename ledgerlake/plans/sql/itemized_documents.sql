-- uses: silver_documents
-- Valid invoices and orders, each document once: its latest valid extraction.
SELECT * EXCLUDE (place), upper(trim(CASE WHEN document_type = 'invoice' THEN purchase_order_number
                                         ELSE business_document_number END, ' ')) AS number_key
FROM (SELECT *, row_number() OVER (PARTITION BY document_type, document_id
                                   ORDER BY extracted_at DESC, payload_text DESC NULLS LAST) AS place
      FROM silver_documents
      WHERE validation_status = 'VALID' AND document_type IN ('invoice', 'purchase_order'))
WHERE place = 1
