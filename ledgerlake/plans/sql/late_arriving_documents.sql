-- uses: silver_documents
SELECT document_id, source_file_path, document_type, document_date, ingested_at,
       CAST(CAST(ingested_at AS DATE) - document_date AS INTEGER) AS lag_days,
       date_trunc('month', document_date) AS spend_month, date_trunc('month', ingested_at) AS arrival_month
FROM silver_documents
WHERE validation_status = 'VALID' AND document_date IS NOT NULL AND CAST(ingested_at AS DATE) - document_date > 45
