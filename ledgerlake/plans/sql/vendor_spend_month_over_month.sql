-- uses: silver_documents, gold_vendor_spend
WITH s AS (
    SELECT *, year(spend_month) * 12 + month(spend_month) AS m FROM gold_vendor_spend WHERE spend_month IS NOT NULL
)
SELECT a.spend_month, a.vendor_name, a.currency, a.document_type, a.total_spend,
       b.total_spend AS previous_spend, CAST(a.total_spend - b.total_spend AS DECIMAL(28,2)) AS change,
       CASE WHEN b.total_spend IS NULL OR b.total_spend = 0 THEN NULL
            ELSE CAST(a.total_spend - b.total_spend AS DOUBLE) / CAST(b.total_spend AS DOUBLE) END AS change_ratio
FROM s a LEFT JOIN s b
  ON a.vendor_name IS NOT DISTINCT FROM b.vendor_name AND a.currency IS NOT DISTINCT FROM b.currency
 AND a.document_type IS NOT DISTINCT FROM b.document_type AND b.m = a.m - 1
