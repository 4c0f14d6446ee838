-- uses: silver_documents
SELECT document_id, invoice_number, purchase_order_number, document_date AS invoice_date, due_date,
       seller_name AS vendor_name, buyer_name AS customer_name, currency, subtotal, tax_amount,
       shipping_amount, discount_amount, total_amount, payment_terms, source_file_name
FROM silver_documents WHERE validation_status = 'VALID' AND document_type = 'invoice'
