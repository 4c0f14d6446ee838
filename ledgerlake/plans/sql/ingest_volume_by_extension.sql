WITH f AS (
    SELECT *, lower(coalesce(regexp_extract(path, '\.([^.]*)$', 1), '')) AS file_extension FROM doc_files
)
SELECT CAST(modificationTime AS DATE) AS day, file_extension, count(*) AS files, sum(length) AS bytes,
       count(DISTINCT sha256(content)) AS distinct_contents,
       file_extension IN ('pdf', 'png', 'jpg', 'jpeg', 'tif', 'tiff', 'doc', 'docx', 'ppt', 'pptx') AS supported
FROM f GROUP BY ALL
