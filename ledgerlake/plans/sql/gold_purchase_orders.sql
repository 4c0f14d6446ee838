-- uses: silver_documents
SELECT document_id, business_document_number AS purchase_order_number,
       document_date AS purchase_order_date, requested_ship_date, buyer_name,
       seller_name AS vendor_name, currency, subtotal, tax_amount, shipping_amount,
       discount_amount, total_amount, source_file_name
FROM silver_documents WHERE validation_status = 'VALID' AND document_type = 'purchase_order'
