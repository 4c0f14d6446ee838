WITH f AS (
    SELECT *, lower(coalesce(regexp_extract(path, '\.([^.]*)$', 1), '')) AS file_extension FROM doc_files
)
SELECT path AS source_file_path, regexp_extract(path, '([^/]*)$', 1) AS source_file_name,
       file_extension, length AS file_size_bytes, modificationTime AS source_modified_at,
       CASE WHEN file_extension NOT IN ('pdf', 'png', 'jpg', 'jpeg', 'tif', 'tiff', 'doc', 'docx', 'ppt', 'pptx')
            THEN 'UNSUPPORTED_EXTENSION' ELSE 'EMPTY_FILE' END AS reason
FROM f
WHERE file_extension NOT IN ('pdf', 'png', 'jpg', 'jpeg', 'tif', 'tiff', 'doc', 'docx', 'ppt', 'pptx') OR length = 0
