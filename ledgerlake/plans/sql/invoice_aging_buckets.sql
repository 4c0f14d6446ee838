-- uses: silver_documents
WITH inv AS (
    SELECT *, DATE '2025-01-31' - due_date AS days
    FROM silver_documents WHERE validation_status = 'VALID' AND document_type = 'invoice'
)
SELECT currency,
       CASE WHEN due_date IS NULL THEN 'no_due_date' WHEN days <= 0 THEN 'not_due' WHEN days <= 30 THEN '1-30'
            WHEN days <= 60 THEN '31-60' WHEN days <= 90 THEN '61-90' ELSE '90+' END AS bucket,
       count(*) AS invoices, CAST(sum(total_amount) AS DECIMAL(28,2)) AS amount
FROM inv GROUP BY 1, 2
