WITH f AS (
    SELECT *, lower(coalesce(regexp_extract(path, '\.([^.]*)$', 1), '')) AS file_extension, sha256(content) AS h
    FROM doc_files
), s AS (
    SELECT * FROM f WHERE file_extension IN ('pdf', 'png', 'jpg', 'jpeg', 'tif', 'tiff', 'doc', 'docx', 'ppt', 'pptx')
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY modificationTime DESC, h DESC) AS rn,
           count(DISTINCT modificationTime) OVER (PARTITION BY path) AS version_count
    FROM s
)
SELECT path AS source_file_path, h AS document_id, regexp_extract(path, '([^/]*)$', 1) AS source_file_name,
       file_extension, length AS file_size_bytes, modificationTime AS source_modified_at, version_count
FROM ranked WHERE rn = 1
