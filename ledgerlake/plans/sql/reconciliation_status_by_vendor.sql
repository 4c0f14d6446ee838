-- uses: silver_documents, gold_invoice_po_reconciliation
SELECT upper(trim(invoice_vendor_name, ' ')) AS vendor_key,
       count(*) FILTER (WHERE match_status = 'MATCHED') AS matched,
       count(*) FILTER (WHERE match_status = 'INVOICE_HAS_NO_PO_NUMBER') AS invoice_has_no_po_number,
       count(*) FILTER (WHERE match_status = 'PO_NOT_FOUND') AS po_not_found,
       count(*) FILTER (WHERE match_status = 'VENDOR_MISMATCH') AS vendor_mismatch,
       count(*) FILTER (WHERE match_status = 'CURRENCY_MISMATCH') AS currency_mismatch,
       count(*) FILTER (WHERE match_status = 'INVOICE_EXCEEDS_PO') AS invoice_exceeds_po,
       count(*) AS pairs
FROM gold_invoice_po_reconciliation GROUP BY 1
