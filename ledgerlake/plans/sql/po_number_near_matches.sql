-- uses: silver_documents, gold_invoice_po_reconciliation
WITH r AS (
    SELECT *, regexp_replace(upper(invoice_po_number), '[^A-Z0-9]', '', 'g') AS loose
    FROM gold_invoice_po_reconciliation WHERE match_status = 'PO_NOT_FOUND'
), po AS (
    SELECT *, regexp_replace(upper(business_document_number), '[^A-Z0-9]', '', 'g') AS loose
    FROM silver_documents WHERE validation_status = 'VALID' AND document_type = 'purchase_order'
)
SELECT r.invoice_document_id, r.invoice_po_number, p.document_id AS purchase_order_document_id,
       p.business_document_number AS purchase_order_number,
       coalesce(r.invoice_vendor_name IS NOT NULL AND p.seller_name IS NOT NULL
                AND upper(trim(r.invoice_vendor_name, ' ')) = upper(trim(p.seller_name, ' ')), false) AS same_vendor
FROM r JOIN po p ON r.loose = p.loose
WHERE r.loose <> ''
