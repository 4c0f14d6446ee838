WITH p AS (
    SELECT document_id, source_file_path, extracted_at,
           json_extract_string(TRY_CAST(extracted_document AS JSON), '$.response.payment_method.value') AS payment_method
    FROM doc_extractions WHERE TRY_CAST(extracted_document AS JSON) IS NOT NULL
)
SELECT document_id, source_file_path, extracted_at, payment_method,
       regexp_replace(payment_method,
                      '[0-9](?:[ -]*[0-9]){8,}[ -]*([0-9])[ -]*([0-9])[ -]*([0-9])[ -]*([0-9])',
                      '****\1\2\3\4', 'g') AS payment_method_masked
FROM p WHERE payment_method IS NOT NULL
