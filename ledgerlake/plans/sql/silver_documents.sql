-- Silver headers from doc_extractions: every scalar column of silver_documents
-- except processed_at (run time), plus the raw line_items array as JSON.
WITH src AS (
    SELECT *, TRY_CAST(extracted_document AS JSON) AS j, row_number() OVER () AS header_row
    FROM doc_extractions
), raw AS (
    SELECT *,
        json_extract_string(j, '$.response.document_type.value') AS r_document_type,
        json_extract_string(j, '$.response.document_number.value') AS r_document_number,
        json_extract_string(j, '$.response.invoice_number.value') AS r_invoice_number,
        json_extract_string(j, '$.response.purchase_order_number.value') AS r_purchase_order_number,
        json_extract_string(j, '$.response.receipt_number.value') AS r_receipt_number,
        json_extract_string(j, '$.response.document_date.value') AS r_document_date,
        json_extract_string(j, '$.response.due_date.value') AS r_due_date,
        json_extract_string(j, '$.response.requested_ship_date.value') AS r_requested_ship_date,
        json_extract_string(j, '$.response.currency.value') AS r_currency,
        json_extract_string(j, '$.response.seller_name.value') AS r_seller_name,
        json_extract_string(j, '$.response.buyer_name.value') AS r_buyer_name,
        json_extract_string(j, '$.response.bill_to_address.value') AS bill_to_address,
        json_extract_string(j, '$.response.ship_to_address.value') AS ship_to_address,
        json_extract_string(j, '$.response.payment_method.value') AS payment_method,
        json_extract_string(j, '$.response.payment_terms.value') AS payment_terms,
        json_extract_string(j, '$.response.notes.value') AS notes,
        CASE json_type(j, '$.response.subtotal.value')
            WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(j, '$.response.subtotal.value'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(json_extract_string(j, '$.response.subtotal.value') AS DECIMAL(38,18)) END
            WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(j, '$.response.subtotal.value') AS DECIMAL(38,18))
            WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(j, '$.response.subtotal.value') AS DECIMAL(38,18))
            WHEN 'DOUBLE' THEN TRY_CAST(json_extract_string(j, '$.response.subtotal.value') AS DECIMAL(38,18)) END AS n_subtotal,
        CASE json_type(j, '$.response.tax_amount.value')
            WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(j, '$.response.tax_amount.value'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(json_extract_string(j, '$.response.tax_amount.value') AS DECIMAL(38,18)) END
            WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(j, '$.response.tax_amount.value') AS DECIMAL(38,18))
            WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(j, '$.response.tax_amount.value') AS DECIMAL(38,18))
            WHEN 'DOUBLE' THEN TRY_CAST(json_extract_string(j, '$.response.tax_amount.value') AS DECIMAL(38,18)) END AS n_tax_amount,
        CASE json_type(j, '$.response.shipping_amount.value')
            WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(j, '$.response.shipping_amount.value'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(json_extract_string(j, '$.response.shipping_amount.value') AS DECIMAL(38,18)) END
            WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(j, '$.response.shipping_amount.value') AS DECIMAL(38,18))
            WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(j, '$.response.shipping_amount.value') AS DECIMAL(38,18))
            WHEN 'DOUBLE' THEN TRY_CAST(json_extract_string(j, '$.response.shipping_amount.value') AS DECIMAL(38,18)) END AS n_shipping_amount,
        CASE json_type(j, '$.response.discount_amount.value')
            WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(j, '$.response.discount_amount.value'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(json_extract_string(j, '$.response.discount_amount.value') AS DECIMAL(38,18)) END
            WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(j, '$.response.discount_amount.value') AS DECIMAL(38,18))
            WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(j, '$.response.discount_amount.value') AS DECIMAL(38,18))
            WHEN 'DOUBLE' THEN TRY_CAST(json_extract_string(j, '$.response.discount_amount.value') AS DECIMAL(38,18)) END AS n_discount_amount,
        CASE json_type(j, '$.response.total_amount.value')
            WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(j, '$.response.total_amount.value'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(json_extract_string(j, '$.response.total_amount.value') AS DECIMAL(38,18)) END
            WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(j, '$.response.total_amount.value') AS DECIMAL(38,18))
            WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(j, '$.response.total_amount.value') AS DECIMAL(38,18))
            WHEN 'DOUBLE' THEN TRY_CAST(json_extract_string(j, '$.response.total_amount.value') AS DECIMAL(38,18)) END AS n_total_amount,
        CASE WHEN json_type(j, '$.response.line_items') = 'ARRAY' THEN json_extract(j, '$.response.line_items') END AS line_items_json
    FROM src
), typed AS (
    SELECT *,
        lower(trim(r_document_type, ' ')) AS document_type,
        upper(trim(r_currency, ' ')) AS currency,
        trim(r_document_number, ' ') AS document_number,
        trim(r_invoice_number, ' ') AS invoice_number,
        trim(r_purchase_order_number, ' ') AS purchase_order_number,
        trim(r_receipt_number, ' ') AS receipt_number,
        trim(r_seller_name, ' ') AS seller_name,
        trim(r_buyer_name, ' ') AS buyer_name,
        TRY_CAST(n_subtotal AS DECIMAL(18,2)) AS subtotal,
        TRY_CAST(n_tax_amount AS DECIMAL(18,2)) AS tax_amount,
        TRY_CAST(n_shipping_amount AS DECIMAL(18,2)) AS shipping_amount,
        TRY_CAST(abs(n_discount_amount) AS DECIMAL(18,2)) AS discount_amount,
        TRY_CAST(n_total_amount AS DECIMAL(18,2)) AS total_amount
    FROM raw
), dated AS (
    SELECT *,
        CASE WHEN regexp_full_match(regexp_replace(r_document_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?', 's')
             THEN TRY_CAST(printf('%s-%s-%s', substr(regexp_replace(r_document_date, '^\s+|\s+$', '', 'g'), 1, 4),
                   lpad(coalesce(nullif(regexp_extract(regexp_replace(r_document_date, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-([0-9]{1,2})', 1), ''), '1'), 2, '0'),
                   lpad(coalesce(nullif(regexp_extract(regexp_replace(r_document_date, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{1,2}-([0-9]{1,2})', 1), ''), '1'), 2, '0')) AS DATE) END AS document_date,
        CASE WHEN regexp_full_match(regexp_replace(r_due_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?', 's')
             THEN TRY_CAST(printf('%s-%s-%s', substr(regexp_replace(r_due_date, '^\s+|\s+$', '', 'g'), 1, 4),
                   lpad(coalesce(nullif(regexp_extract(regexp_replace(r_due_date, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-([0-9]{1,2})', 1), ''), '1'), 2, '0'),
                   lpad(coalesce(nullif(regexp_extract(regexp_replace(r_due_date, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{1,2}-([0-9]{1,2})', 1), ''), '1'), 2, '0')) AS DATE) END AS due_date,
        CASE WHEN regexp_full_match(regexp_replace(r_requested_ship_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?', 's')
             THEN TRY_CAST(printf('%s-%s-%s', substr(regexp_replace(r_requested_ship_date, '^\s+|\s+$', '', 'g'), 1, 4),
                   lpad(coalesce(nullif(regexp_extract(regexp_replace(r_requested_ship_date, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-([0-9]{1,2})', 1), ''), '1'), 2, '0'),
                   lpad(coalesce(nullif(regexp_extract(regexp_replace(r_requested_ship_date, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{1,2}-([0-9]{1,2})', 1), ''), '1'), 2, '0')) AS DATE) END AS requested_ship_date,
        coalesce(document_number, invoice_number, purchase_order_number, receipt_number) AS business_document_number,
        CAST(coalesce(subtotal, 0) + coalesce(tax_amount, 0) + coalesce(shipping_amount, 0) - coalesce(discount_amount, 0) AS DECIMAL(18,2)) AS calculated_total
    FROM typed
), checked AS (
    SELECT *, CAST(abs(total_amount - calculated_total) AS DECIMAL(18,2)) AS total_variance FROM dated
)
SELECT document_id, source_file_path, source_file_name, file_extension, file_size_bytes,
       source_modified_at, ingested_at, parsed_at, extracted_at,
       document_type, business_document_number, document_number, invoice_number,
       purchase_order_number, receipt_number, document_date, due_date, requested_ship_date,
       currency, seller_name, buyer_name, bill_to_address, ship_to_address, payment_method,
       payment_terms, notes, subtotal, tax_amount, shipping_amount, discount_amount,
       total_amount, calculated_total, total_variance,
       CASE WHEN document_type IS NULL THEN 'MISSING_DOCUMENT_TYPE'
            WHEN document_type NOT IN ('invoice', 'purchase_order', 'receipt') THEN 'UNSUPPORTED_DOCUMENT_TYPE'
            WHEN business_document_number IS NULL THEN 'MISSING_DOCUMENT_NUMBER'
            WHEN total_amount IS NULL THEN 'MISSING_TOTAL_AMOUNT'
            WHEN total_amount < 0 THEN 'INVALID_TOTAL_AMOUNT'
            WHEN total_variance > 0.02 THEN 'TOTAL_MISMATCH'
            ELSE 'VALID' END AS validation_status,
       line_items_json, header_row, extracted_document AS payload_text
FROM checked
