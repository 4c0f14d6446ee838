-- uses: silver_documents, silver_document_lines, gold_invoice_po_reconciliation
WITH pairs AS (
    SELECT DISTINCT invoice_document_id, purchase_order_document_id
    FROM gold_invoice_po_reconciliation WHERE purchase_order_document_id IS NOT NULL
), per_item AS (
    SELECT document_id, lower(trim(description, ' ')) AS item_key, max(unit_price) AS price
    FROM silver_document_lines WHERE description IS NOT NULL AND unit_price IS NOT NULL GROUP BY 1, 2
)
SELECT p.invoice_document_id, p.purchase_order_document_id, i.item_key,
       i.price AS invoiced_unit_price, o.price AS ordered_unit_price,
       CAST(i.price - o.price AS DECIMAL(19,4)) AS price_change, i.price > o.price AS over_priced
FROM pairs p
JOIN per_item i ON i.document_id = p.invoice_document_id
JOIN per_item o ON o.document_id = p.purchase_order_document_id AND o.item_key = i.item_key
