WITH f AS (
    SELECT *, lower(coalesce(regexp_extract(path, '\.([^.]*)$', 1), '')) AS file_extension, sha256(content) AS h
    FROM doc_files
), s AS (
    SELECT * FROM f WHERE file_extension IN ('pdf', 'png', 'jpg', 'jpeg', 'tif', 'tiff', 'doc', 'docx', 'ppt', 'pptx')
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY h ORDER BY modificationTime, path) AS rn,
           count(*) OVER (PARTITION BY h) AS copies
    FROM s
)
SELECT h AS document_id, path AS source_file_path, regexp_extract(path, '([^/]*)$', 1) AS source_file_name,
       file_extension, length AS file_size_bytes, modificationTime AS source_modified_at, copies
FROM ranked WHERE rn = 1
