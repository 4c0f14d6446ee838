-- uses: silver_documents
WITH base AS (
    SELECT * FROM silver_documents
    WHERE validation_status = 'VALID' AND document_type IN ('invoice', 'receipt') AND seller_name IS NOT NULL
      AND currency IS NOT NULL AND total_amount IS NOT NULL AND document_date IS NOT NULL
), g AS (
    SELECT currency, CAST(year(document_date) AS INTEGER) AS year, seller_name AS vendor_name,
           CAST(sum(total_amount) AS DECIMAL(28,2)) AS spend, count(DISTINCT document_id) AS documents
    FROM base GROUP BY 1, 2, 3
), r AS (
    SELECT *, CAST(rank() OVER (PARTITION BY currency, year ORDER BY spend DESC) AS INTEGER) AS rank FROM g
)
SELECT currency, year, vendor_name, spend, documents, rank FROM r WHERE rank <= 10
