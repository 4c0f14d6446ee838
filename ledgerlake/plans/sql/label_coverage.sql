WITH docs AS (
    SELECT document_id, bool_or(parsed_document.error IS NULL) AS parse_ok,
           bool_or(coalesce(len(parsed_document.elements), 0) > 0) AS has_elements
    FROM parsed_docs GROUP BY 1
), t AS (
    SELECT document_id, reviewed_at, min(field_value) AS v FROM doc_reviews WHERE field_name = 'document_type' GROUP BY 1, 2
), lab AS (
    SELECT document_id, arg_max(v, reviewed_at) AS label FROM t GROUP BY 1
)
SELECT CASE WHEN l.document_id IS NULL THEN 'unlabelled' WHEN l.label IS NULL THEN 'none' ELSE l.label END AS label,
       d.parse_ok, count(*) AS documents, count(*) FILTER (WHERE d.has_elements) AS with_elements
FROM docs d LEFT JOIN lab l ON l.document_id = d.document_id
GROUP BY 1, 2
