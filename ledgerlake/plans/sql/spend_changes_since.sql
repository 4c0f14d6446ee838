-- uses: silver_documents
WITH v AS (
    SELECT * FROM silver_documents WHERE validation_status = 'VALID' AND document_type IN ('invoice', 'receipt')
), a AS (
    SELECT date_trunc('month', document_date) AS spend_month, seller_name AS vendor_name, currency, document_type,
           count(DISTINCT document_id) AS document_count, CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_spend
    FROM v GROUP BY ALL
), b AS (
    SELECT date_trunc('month', document_date) AS spend_month, seller_name AS vendor_name, currency, document_type,
           count(DISTINCT document_id) AS document_count, CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_spend
    FROM v WHERE extracted_at < TIMESTAMPTZ '2024-10-01 00:00:00+00' GROUP BY ALL
)
SELECT a.spend_month, a.vendor_name, a.currency, a.document_type, b.document_count AS count_before,
       a.document_count AS count_after, b.total_spend AS spend_before, a.total_spend AS spend_after,
       CAST(coalesce(a.total_spend, 0) - coalesce(b.total_spend, 0) AS DECIMAL(28,2)) AS delta
FROM a LEFT JOIN b
  ON a.spend_month IS NOT DISTINCT FROM b.spend_month AND a.vendor_name IS NOT DISTINCT FROM b.vendor_name
 AND a.currency IS NOT DISTINCT FROM b.currency AND a.document_type IS NOT DISTINCT FROM b.document_type
WHERE a.document_count IS DISTINCT FROM b.document_count OR a.total_spend IS DISTINCT FROM b.total_spend
