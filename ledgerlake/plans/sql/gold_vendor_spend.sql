-- uses: silver_documents
-- Monthly spend per vendor, currency and type over valid invoices and receipts.
SELECT date_trunc('month', document_date) AS spend_month, seller_name AS vendor_name, currency,
       document_type, count(DISTINCT document_id) AS document_count,
       CAST(sum(subtotal) AS DECIMAL(28,2)) AS subtotal_amount,
       CAST(sum(tax_amount) AS DECIMAL(28,2)) AS tax_amount,
       CAST(sum(shipping_amount) AS DECIMAL(28,2)) AS shipping_amount,
       CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_spend
FROM silver_documents
WHERE validation_status = 'VALID' AND document_type IN ('invoice', 'receipt')
GROUP BY ALL
