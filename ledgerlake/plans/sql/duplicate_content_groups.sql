SELECT sha256(content) AS document_id, count(DISTINCT path) AS path_count, count(*) AS row_count,
       count(*) * max(length) AS total_bytes, min(modificationTime) AS first_seen, min(path) AS first_path
FROM doc_files GROUP BY 1 HAVING count(DISTINCT path) >= 2
