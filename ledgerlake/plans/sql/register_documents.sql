WITH f AS (
    SELECT *, lower(coalesce(regexp_extract(path, '\.([^.]*)$', 1), '')) AS file_extension FROM doc_files
)
SELECT sha256(content) AS document_id, path AS source_file_path,
       regexp_extract(path, '([^/]*)$', 1) AS source_file_name, file_extension,
       length AS file_size_bytes, modificationTime AS source_modified_at, content AS document_content
FROM f WHERE file_extension IN ('pdf', 'png', 'jpg', 'jpeg', 'tif', 'tiff', 'doc', 'docx', 'ppt', 'pptx')
