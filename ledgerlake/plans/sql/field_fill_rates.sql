WITH p AS (
    SELECT TRY_CAST(extracted_document AS JSON) AS j FROM doc_extractions
), rows AS (
    SELECT j, CASE WHEN json_type(j, '$.response.document_type.value') = 'VARCHAR'
                   THEN lower(trim(json_extract_string(j, '$.response.document_type.value'), ' ')) END AS type_key
    FROM p WHERE j IS NOT NULL
), fields AS (
    SELECT field_name FROM field_specs WHERE parent_field IS NULL AND type_word IN ('string', 'number')
), types AS (
    SELECT type_key, count(*) AS documents FROM rows GROUP BY 1
)
SELECT t.type_key, f.field_name, t.documents,
       (SELECT count(*) FROM rows r
        WHERE r.type_key IS NOT DISTINCT FROM t.type_key
          AND coalesce(json_type(r.j, '$.response.' || f.field_name || '.value'), 'NULL') <> 'NULL') AS filled,
       CAST((SELECT count(*) FROM rows r
        WHERE r.type_key IS NOT DISTINCT FROM t.type_key
          AND coalesce(json_type(r.j, '$.response.' || f.field_name || '.value'), 'NULL') <> 'NULL') AS DOUBLE) / t.documents AS fill_rate
FROM types t CROSS JOIN fields f
