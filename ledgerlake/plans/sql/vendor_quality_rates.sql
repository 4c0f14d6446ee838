-- uses: silver_documents, silver_document_lines
WITH l AS (
    SELECT header_row, count(*) AS n,
           count(*) FILTER (WHERE line_validation_status = 'LINE_AMOUNT_MISMATCH') AS mm
    FROM silver_document_lines GROUP BY 1
)
SELECT upper(trim(d.seller_name, ' ')) AS vendor_key, count(*) AS documents,
       count(*) FILTER (WHERE d.validation_status = 'VALID') AS valid,
       count(*) FILTER (WHERE d.validation_status = 'TOTAL_MISMATCH') AS total_mismatch,
       CAST(count(*) FILTER (WHERE d.validation_status = 'VALID') AS DOUBLE) / count(*) AS valid_rate,
       coalesce(sum(l.n), 0) AS lines, coalesce(sum(l.mm), 0) AS line_mismatch
FROM silver_documents d LEFT JOIN l ON l.header_row = d.header_row
GROUP BY 1
