-- uses: silver_documents
WITH base AS (
    SELECT currency, CAST(year(document_date) AS INTEGER) AS year, CAST(month(document_date) AS INTEGER) AS month,
           document_id, total_amount
    FROM silver_documents
    WHERE validation_status = 'VALID' AND document_type IN ('invoice', 'receipt') AND document_date IS NOT NULL
)
SELECT 'month' AS level, currency, year, month, count(DISTINCT document_id) AS documents,
       CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_spend
FROM base GROUP BY currency, year, month
UNION ALL
SELECT 'year', currency, year, NULL, count(DISTINCT document_id), CAST(sum(total_amount) AS DECIMAL(28,2))
FROM base GROUP BY currency, year
UNION ALL
SELECT 'currency', currency, NULL, NULL, count(DISTINCT document_id), CAST(sum(total_amount) AS DECIMAL(28,2))
FROM base GROUP BY currency
