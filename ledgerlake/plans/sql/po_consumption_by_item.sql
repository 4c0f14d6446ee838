-- uses: document_items
SELECT o.document_id AS purchase_order_document_id, d.business_document_number AS purchase_order_number, o.item_key,
       CAST(any_value(o.quantity) AS DECIMAL(28,4)) AS ordered_quantity, count(i.document_id) AS invoices,
       CAST(coalesce(sum(i.quantity), 0) AS DECIMAL(28,4)) AS invoiced_quantity,
       CAST(any_value(o.quantity) - coalesce(sum(i.quantity), 0) AS DECIMAL(28,4)) AS remaining_quantity,
       coalesce(any_value(o.quantity) - coalesce(sum(i.quantity), 0) < 0, false) AS over_invoiced
FROM document_items o
JOIN itemized_documents d ON d.document_id = o.document_id AND d.document_type = 'purchase_order'
LEFT JOIN document_items i ON i.document_type = 'invoice' AND i.number_key = o.number_key AND i.item_key = o.item_key
WHERE o.document_type = 'purchase_order'
GROUP BY 1, 2, 3
