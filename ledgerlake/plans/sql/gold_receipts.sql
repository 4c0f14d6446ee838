-- uses: silver_documents
SELECT document_id, receipt_number, document_date AS transaction_date, seller_name AS merchant_name,
       currency, subtotal, tax_amount, total_amount, payment_method, source_file_name
FROM silver_documents WHERE validation_status = 'VALID' AND document_type = 'receipt'
