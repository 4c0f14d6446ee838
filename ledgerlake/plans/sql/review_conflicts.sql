WITH g AS (
    SELECT document_id, field_name, list_sort(list(DISTINCT field_value) FILTER (WHERE field_value IS NOT NULL)) AS value_list,
           bool_or(field_value IS NULL) AS has_null, count(DISTINCT reviewer) AS reviewers,
           max(reviewed_at) AS latest_at
    FROM doc_reviews GROUP BY 1, 2
)
SELECT g.document_id, g.field_name, g.value_list, g.has_null, g.reviewers,
       (SELECT min(r.field_value) FROM doc_reviews r
        WHERE r.document_id = g.document_id AND r.field_name = g.field_name AND r.reviewed_at = g.latest_at) AS latest_value
FROM g WHERE len(g.value_list) + CASE WHEN g.has_null THEN 1 ELSE 0 END >= 2
