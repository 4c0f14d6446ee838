-- uses: silver_documents
-- Silver lines: one row per element of each silver header's line_items array.
WITH elems AS (
    SELECT document_id, document_type, business_document_number, currency, header_row,
           pos, json_extract(line_items_json, '$[' || pos || ']') AS e
    FROM (SELECT *, unnest(range(CAST(json_array_length(line_items_json) AS BIGINT))) AS pos
          FROM silver_documents WHERE line_items_json IS NOT NULL)
), fields AS (
    SELECT *,
        CASE WHEN json_type(e, '$.line_number.value') IN ('UBIGINT', 'BIGINT')
             THEN TRY_CAST(json_extract_string(e, '$.line_number.value') AS INTEGER) END AS printed_line_number,
        trim(json_extract_string(e, '$.description.value'), ' ') AS description,
        CASE json_type(e, '$.quantity.value')
            WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(e, '$.quantity.value'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(json_extract_string(e, '$.quantity.value') AS DECIMAL(38,18)) END
            WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(e, '$.quantity.value') AS DECIMAL(38,18))
            WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(e, '$.quantity.value') AS DECIMAL(38,18))
            WHEN 'DOUBLE' THEN TRY_CAST(json_extract_string(e, '$.quantity.value') AS DECIMAL(38,18)) END AS n_quantity,
        CASE json_type(e, '$.unit_price.value')
            WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(e, '$.unit_price.value'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(json_extract_string(e, '$.unit_price.value') AS DECIMAL(38,18)) END
            WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(e, '$.unit_price.value') AS DECIMAL(38,18))
            WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(e, '$.unit_price.value') AS DECIMAL(38,18))
            WHEN 'DOUBLE' THEN TRY_CAST(json_extract_string(e, '$.unit_price.value') AS DECIMAL(38,18)) END AS n_unit_price,
        CASE json_type(e, '$.amount.value')
            WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(e, '$.amount.value'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(json_extract_string(e, '$.amount.value') AS DECIMAL(38,18)) END
            WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(e, '$.amount.value') AS DECIMAL(38,18))
            WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(e, '$.amount.value') AS DECIMAL(38,18))
            WHEN 'DOUBLE' THEN TRY_CAST(json_extract_string(e, '$.amount.value') AS DECIMAL(38,18)) END AS n_amount
    FROM elems
), typed AS (
    SELECT *,
        coalesce(printed_line_number, CAST(pos + 1 AS INTEGER)) AS line_number,
        TRY_CAST(n_quantity AS DECIMAL(18,4)) AS quantity,
        TRY_CAST(n_unit_price AS DECIMAL(18,4)) AS unit_price,
        TRY_CAST(n_amount AS DECIMAL(18,2)) AS line_amount
    FROM fields
), calc AS (
    SELECT *, TRY_CAST(CAST(quantity AS DECIMAL(19,4)) * CAST(unit_price AS DECIMAL(19,4)) AS DECIMAL(18,2)) AS calculated_line_amount
    FROM typed
), var AS (
    SELECT *, CAST(abs(line_amount - calculated_line_amount) AS DECIMAL(18,2)) AS line_amount_variance FROM calc
)
SELECT document_id, document_type, business_document_number, line_number, description,
       quantity, unit_price, line_amount, calculated_line_amount, line_amount_variance,
       CASE WHEN description IS NULL THEN 'MISSING_DESCRIPTION'
            WHEN line_amount IS NULL THEN 'MISSING_LINE_AMOUNT'
            WHEN line_amount_variance > 0.02 THEN 'LINE_AMOUNT_MISMATCH'
            ELSE 'VALID' END AS line_validation_status,
       currency, header_row
FROM var
