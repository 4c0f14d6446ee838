-- uses: silver_documents
-- Invoices left-joined to valid POs on the trimmed, upper-cased PO number.
WITH inv AS (
    SELECT * FROM silver_documents WHERE validation_status = 'VALID' AND document_type = 'invoice'
), po AS (
    SELECT * FROM silver_documents WHERE validation_status = 'VALID' AND document_type = 'purchase_order'
)
SELECT i.document_id AS invoice_document_id, i.invoice_number,
       i.purchase_order_number AS invoice_po_number, i.seller_name AS invoice_vendor_name,
       i.currency AS invoice_currency, i.total_amount AS invoice_total,
       p.document_id AS purchase_order_document_id, p.business_document_number AS matched_po_number,
       p.seller_name AS purchase_order_vendor_name, p.currency AS purchase_order_currency,
       p.total_amount AS purchase_order_total,
       CASE WHEN i.purchase_order_number IS NULL THEN 'INVOICE_HAS_NO_PO_NUMBER'
            WHEN p.document_id IS NULL THEN 'PO_NOT_FOUND'
            WHEN i.seller_name IS NOT NULL AND p.seller_name IS NOT NULL
                 AND upper(trim(i.seller_name, ' ')) <> upper(trim(p.seller_name, ' ')) THEN 'VENDOR_MISMATCH'
            WHEN i.currency IS NOT NULL AND p.currency IS NOT NULL AND i.currency <> p.currency THEN 'CURRENCY_MISMATCH'
            WHEN i.total_amount > p.total_amount THEN 'INVOICE_EXCEEDS_PO'
            ELSE 'MATCHED' END AS match_status
FROM inv i LEFT JOIN po p
  ON upper(trim(i.purchase_order_number, ' ')) = upper(trim(p.business_document_number, ' '))
