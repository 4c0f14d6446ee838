-- uses: document_items
WITH open_invoices AS (
    SELECT *, upper(trim(seller_name, ' ')) AS vendor FROM itemized_documents i
    WHERE document_type = 'invoice' AND NOT EXISTS (
        SELECT 1 FROM itemized_documents o WHERE o.document_type = 'purchase_order' AND o.number_key = i.number_key)
), pairs AS (
    SELECT i.document_id AS invoice_document_id, o.document_id AS purchase_order_document_id,
           o.business_document_number AS purchase_order_number, count(*) AS shared_items,
           CAST(abs(i.total_amount - o.total_amount) AS DECIMAL(18,2)) AS total_gap
    FROM open_invoices i
    JOIN itemized_documents o ON o.document_type = 'purchase_order' AND o.currency = i.currency
         AND upper(trim(o.seller_name, ' ')) = i.vendor
    JOIN document_items a ON a.document_type = 'invoice' AND a.document_id = i.document_id
    JOIN document_items b ON b.document_type = 'purchase_order' AND b.document_id = o.document_id AND b.item_key = a.item_key
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY invoice_document_id
                                 ORDER BY shared_items DESC, total_gap, purchase_order_document_id) AS place FROM pairs
)
SELECT invoice_document_id, purchase_order_document_id, purchase_order_number,
       (SELECT count(*) FROM document_items a WHERE a.document_type = 'invoice' AND a.document_id = invoice_document_id) AS invoice_items,
       shared_items, total_gap
FROM ranked WHERE place = 1
