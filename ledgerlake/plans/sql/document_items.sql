-- uses: itemized_documents, silver_document_lines
-- Quantity per document and item of those documents.
SELECT d.document_type, d.document_id, d.number_key, lower(l.description) AS item_key, sum(l.quantity) AS quantity
FROM itemized_documents d JOIN silver_document_lines l USING (header_row)
WHERE l.description IS NOT NULL
GROUP BY ALL
