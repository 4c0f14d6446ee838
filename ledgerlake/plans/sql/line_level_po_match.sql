-- uses: silver_documents, silver_document_lines, gold_invoice_po_reconciliation
WITH pairs AS (
    SELECT DISTINCT invoice_document_id, purchase_order_document_id
    FROM gold_invoice_po_reconciliation WHERE purchase_order_document_id IS NOT NULL
), per_item AS (
    SELECT document_id, lower(trim(description, ' ')) AS item_key, sum(quantity) AS q
    FROM silver_document_lines WHERE description IS NOT NULL GROUP BY 1, 2
), a AS (
    SELECT p.*, i.item_key, i.q AS invoiced_quantity FROM pairs p JOIN per_item i ON i.document_id = p.invoice_document_id
), b AS (
    SELECT p.*, i.item_key, i.q AS ordered_quantity FROM pairs p JOIN per_item i ON i.document_id = p.purchase_order_document_id
)
SELECT coalesce(a.invoice_document_id, b.invoice_document_id) AS invoice_document_id,
       coalesce(a.purchase_order_document_id, b.purchase_order_document_id) AS purchase_order_document_id,
       coalesce(a.item_key, b.item_key) AS item_key,
       CAST(a.invoiced_quantity AS DECIMAL(28,4)) AS invoiced_quantity,
       CAST(b.ordered_quantity AS DECIMAL(28,4)) AS ordered_quantity,
       coalesce((a.invoiced_quantity IS NOT NULL AND b.ordered_quantity IS NOT NULL AND a.invoiced_quantity > b.ordered_quantity)
                OR (b.ordered_quantity IS NULL AND a.invoiced_quantity IS NOT NULL), false) AS over_quantity
FROM a FULL OUTER JOIN b
  ON a.invoice_document_id = b.invoice_document_id AND a.purchase_order_document_id = b.purchase_order_document_id
 AND a.item_key = b.item_key
