-- uses: silver_documents
SELECT document_type, validation_status, count(*) AS header_rows, count(DISTINCT document_id) AS distinct_documents,
       CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_amount
FROM silver_documents GROUP BY ALL
