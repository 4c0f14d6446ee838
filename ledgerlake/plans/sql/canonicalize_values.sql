-- Fixed locale: slash dates month first, '$' is USD, '.' is the decimal mark.
WITH p AS (
    SELECT document_id, source_file_path, extracted_at, TRY_CAST(extracted_document AS JSON) AS j FROM doc_extractions
), r AS (
    SELECT document_id, source_file_path, extracted_at,
           json_extract_string(j, '$.response.document_date.value') AS raw_date,
           json_extract_string(j, '$.response.currency.value') AS raw_currency,
           json_extract_string(j, '$.response.total_amount.value') AS raw_total,
           json_type(j, '$.response.total_amount.value') AS total_type,
           trim(json_extract_string(j, '$.response.document_date.value')) AS d,
           lower(trim(json_extract_string(j, '$.response.document_date.value'))) AS ld
    FROM p WHERE j IS NOT NULL
), m AS (
    SELECT *, ['january','february','march','april','may','june','july','august','september','october','november','december'] AS months,
           ['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'] AS mons
    FROM r
), parts AS (
    SELECT *,
        CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN [regexp_extract(d, '^([0-9]{4})', 1), regexp_extract(d, '-([0-9]{1,2})-', 1), regexp_extract(d, '-([0-9]{1,2})$', 1)]
             WHEN regexp_full_match(d, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN [regexp_extract(d, '^([0-9]{4})', 1), regexp_extract(d, '/([0-9]{1,2})/', 1), regexp_extract(d, '/([0-9]{1,2})$', 1)]
             WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN [regexp_extract(d, '([0-9]{4})$', 1), regexp_extract(d, '^([0-9]{1,2})/', 1), regexp_extract(d, '/([0-9]{1,2})/', 1)]
             WHEN regexp_full_match(d, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN [regexp_extract(d, '([0-9]{4})$', 1), regexp_extract(d, '\.([0-9]{1,2})\.', 1), regexp_extract(d, '^([0-9]{1,2})\.', 1)]
             WHEN regexp_full_match(ld, '[0-9]{1,2} [a-z]+ [0-9]{4}') THEN [regexp_extract(ld, '([0-9]{4})$', 1),
                  CAST(coalesce(nullif(list_position(months, regexp_extract(ld, ' ([a-z]+) ', 1)), 0), nullif(list_position(mons, regexp_extract(ld, ' ([a-z]+) ', 1)), 0)) AS VARCHAR),
                  regexp_extract(ld, '^([0-9]{1,2})', 1)]
             WHEN regexp_full_match(ld, '[a-z]+ [0-9]{1,2}, [0-9]{4}') THEN [regexp_extract(ld, '([0-9]{4})$', 1),
                  CAST(coalesce(nullif(list_position(months, regexp_extract(ld, '^([a-z]+)', 1)), 0), nullif(list_position(mons, regexp_extract(ld, '^([a-z]+)', 1)), 0)) AS VARCHAR),
                  regexp_extract(ld, ' ([0-9]{1,2}),', 1)]
        END AS ymd,
        regexp_replace(regexp_replace(trim(raw_total), '^(\$|€|£|¥|[A-Za-z]{3})\s*', ''), '\s*(\$|€|£|¥|[A-Za-z]{3})$', '') AS t1,
        trim(raw_total) AS t0
    FROM m
)
SELECT document_id, source_file_path, extracted_at, raw_date,
       TRY_CAST(ymd[1] || '-' || lpad(ymd[2], 2, '0') || '-' || lpad(ymd[3], 2, '0') AS DATE) AS document_date,
       raw_currency,
       CASE WHEN regexp_full_match(upper(trim(raw_currency, ' ')), '[A-Z]{3}') THEN upper(trim(raw_currency, ' '))
            WHEN trim(raw_currency, ' ') = '$' THEN 'USD' WHEN trim(raw_currency, ' ') = '€' THEN 'EUR'
            WHEN trim(raw_currency, ' ') = '£' THEN 'GBP' WHEN trim(raw_currency, ' ') = '¥' THEN 'JPY' END AS currency,
       raw_total,
       CASE WHEN total_type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(TRY_CAST(raw_total AS DECIMAL(38,18)) AS DECIMAL(18,2))
            WHEN total_type = 'VARCHAR' THEN
                CASE WHEN regexp_full_match(replace(trim(CASE WHEN regexp_matches(t0, '^(\$|€|£|¥|[A-Za-z]{3})') THEN regexp_replace(t0, '^(\$|€|£|¥|[A-Za-z]{3})\s*', '') ELSE regexp_replace(t0, '\s*(\$|€|£|¥|[A-Za-z]{3})$', '') END), ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                     THEN TRY_CAST(TRY_CAST(replace(trim(CASE WHEN regexp_matches(t0, '^(\$|€|£|¥|[A-Za-z]{3})') THEN regexp_replace(t0, '^(\$|€|£|¥|[A-Za-z]{3})\s*', '') ELSE regexp_replace(t0, '\s*(\$|€|£|¥|[A-Za-z]{3})$', '') END), ',', '') AS DECIMAL(38,18)) AS DECIMAL(18,2)) END
       END AS total_amount
FROM parts
