-- uses: silver_documents
WITH inv AS (
    SELECT * FROM silver_documents WHERE validation_status = 'VALID' AND document_type = 'invoice'
), po AS (
    SELECT * FROM silver_documents WHERE validation_status = 'VALID' AND document_type = 'purchase_order'
)
SELECT p.document_id, p.business_document_number AS purchase_order_number, p.seller_name AS vendor_name,
       p.currency, p.total_amount, p.document_date AS purchase_order_date,
       CAST(DATE '2025-01-31' - p.document_date AS INTEGER) AS age_days
FROM po p
WHERE NOT EXISTS (SELECT 1 FROM inv i
                  WHERE upper(trim(i.purchase_order_number, ' ')) = upper(trim(p.business_document_number, ' ')))
