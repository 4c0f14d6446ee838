-- uses: silver_documents
WITH c AS (
    SELECT upper(trim(seller_name, ' ')) AS vendor_key, count(*) AS approx_rows
    FROM silver_documents WHERE seller_name IS NOT NULL GROUP BY 1
)
SELECT vendor_key, approx_rows FROM c WHERE approx_rows >= 0.01 * (SELECT count(*) FROM silver_documents)
