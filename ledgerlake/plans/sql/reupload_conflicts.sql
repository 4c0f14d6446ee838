WITH f AS (SELECT path, modificationTime, sha256(content) AS h FROM doc_files)
SELECT path AS source_file_path, count(DISTINCT h) AS versions, min(modificationTime) AS first_modified,
       max(modificationTime) AS last_modified, arg_min(h, (modificationTime, h)) AS ingested_document_id,
       arg_max(h, (modificationTime, h)) AS latest_document_id
FROM f GROUP BY path HAVING count(DISTINCT h) >= 2
