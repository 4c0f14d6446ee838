-- uses: silver_documents, silver_document_lines
SELECT d.document_id, d.source_file_path, d.extracted_at, d.document_type, d.business_document_number,
       d.total_amount, d.total_variance, d.validation_status AS reason,
       (SELECT count(*) FROM silver_document_lines l
        WHERE l.header_row = d.header_row AND l.line_validation_status <> 'VALID') AS invalid_lines
FROM silver_documents d WHERE d.validation_status <> 'VALID'
