-- uses: silver_documents
SELECT document_id, source_file_path, extracted_at, document_type, business_document_number,
       total_amount, calculated_total, total_variance, validation_status
FROM silver_documents
