-- uses: silver_documents
WITH s AS (
    SELECT * FROM silver_documents
), r AS (
    SELECT *, row_number() OVER (PARTITION BY source_file_path ORDER BY extracted_at DESC, payload_text DESC NULLS LAST, document_id DESC) AS rn,
           count(*) OVER (PARTITION BY source_file_path) AS extraction_count
    FROM s
)
SELECT document_id, source_file_path, extracted_at, document_type, business_document_number, total_amount,
       calculated_total, total_variance, validation_status, extraction_count
FROM r WHERE rn = 1
