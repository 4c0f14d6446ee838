SELECT file_extension, parsed_document.error AS error, count(*) AS rows,
       count(DISTINCT document_id) AS distinct_documents, sum(file_size_bytes) AS bytes,
       max(parsed_at) AS last_parsed_at
FROM parsed_docs GROUP BY 1, 2
