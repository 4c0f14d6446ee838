-- uses: silver_documents
-- Per valid PO row: all citing valid invoices summed.
WITH inv AS (
    SELECT * FROM silver_documents WHERE validation_status = 'VALID' AND document_type = 'invoice'
), po AS (
    SELECT * FROM silver_documents WHERE validation_status = 'VALID' AND document_type = 'purchase_order'
)
SELECT p.document_id AS purchase_order_document_id, p.business_document_number AS purchase_order_number,
       p.currency, p.total_amount AS purchase_order_total, count(i.document_id) AS invoice_rows,
       CAST(coalesce(sum(i.total_amount), 0) AS DECIMAL(28,2)) AS billed_total,
       CAST(p.total_amount - coalesce(sum(i.total_amount), 0) AS DECIMAL(28,2)) AS remaining,
       coalesce(sum(i.total_amount), 0) > p.total_amount AS over_billed,
       coalesce(bool_or(i.currency IS NOT NULL AND p.currency IS NOT NULL AND i.currency <> p.currency), false) AS mixed_currency
FROM po p LEFT JOIN inv i
  ON upper(trim(i.purchase_order_number, ' ')) = upper(trim(p.business_document_number, ' '))
GROUP BY p.header_row, p.document_id, p.business_document_number, p.currency, p.total_amount
