WITH p AS (
    SELECT document_id, TRY_CAST(extracted_document AS JSON) AS j FROM doc_extractions WHERE extracted_document IS NOT NULL
), known_h AS (
    SELECT field_name FROM field_specs WHERE parent_field IS NULL
), known_i AS (
    SELECT field_name FROM field_specs WHERE parent_field = 'line_items' AND field_name <> 'line_items.element'
), hk AS (
    SELECT DISTINCT document_id, rid, k FROM (
        SELECT document_id, row_number() OVER () AS rid, unnest(json_keys(j, '$.response')) AS k
        FROM p WHERE json_type(j, '$.response') = 'OBJECT')
), ik AS (
    SELECT DISTINCT document_id, rid, k FROM (
        SELECT document_id, rid, unnest(json_keys(e)) AS k FROM (
            SELECT document_id, rid, unnest(json_extract(j, '$.response.line_items[*]')) AS e
            FROM (SELECT *, row_number() OVER () AS rid FROM p) WHERE json_type(j, '$.response.line_items') = 'ARRAY')
        WHERE json_type(e) = 'OBJECT')
)
SELECT 'header' AS level, k AS field_name, count(*) AS rows, min(document_id) AS first_document_id
FROM hk WHERE k NOT IN (SELECT field_name FROM known_h) GROUP BY k
UNION ALL
SELECT 'line_item', k, count(*), min(document_id)
FROM ik WHERE k NOT IN (SELECT field_name FROM known_i) GROUP BY k
