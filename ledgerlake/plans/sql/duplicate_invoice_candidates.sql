-- uses: silver_documents
WITH k AS (
    SELECT upper(trim(seller_name, ' ')) AS vendor_key,
           regexp_replace(upper(invoice_number), '[^\p{L}\p{N}]', '', 'g') AS number_key,
           document_id, total_amount, document_date AS invoice_date
    FROM silver_documents WHERE validation_status = 'VALID' AND document_type = 'invoice'
)
SELECT vendor_key, number_key, count(DISTINCT document_id) AS documents, count(*) AS invoice_rows,
       list_sort(list(DISTINCT document_id)) AS document_ids, count(DISTINCT total_amount) AS distinct_totals,
       min(invoice_date) AS first_invoice_date
FROM k
WHERE vendor_key IS NOT NULL AND vendor_key <> '' AND number_key IS NOT NULL AND number_key <> ''
GROUP BY vendor_key, number_key HAVING count(DISTINCT document_id) >= 2
