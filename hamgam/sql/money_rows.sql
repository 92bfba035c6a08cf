-- uses: crm_ids, settings
SELECT r.*, c.id AS contact_id, p.id AS product_id
FROM (
    SELECT 'invoice_headers' AS source_table, invoice_vid AS record_key, idd, fetch_status, fetch_message, is_delete,
           person_ref, (SELECT buyer_key FROM settings) AS person_key, NULL::VARCHAR AS product_vid,
           issue_date AS business_day,
           (SELECT coalesce(sum(coalesce(nullif(quantity, 0), 1)::HUGEINT * unit_price), 0)
            FROM invoice_items i WHERE i.invoice_vid = h.invoice_vid AND i.is_delete IS NULL) AS worth
    FROM invoice_headers h
    UNION ALL
    SELECT 'service_invoices', invoice_vid, idd, fetch_status, fetch_message, is_delete,
           person_ref, (SELECT buyer_key FROM settings), product_vid, issue_date::DATE,
           coalesce(nullif(quantity, 0), 1) * coalesce(trunc(unit_price), 0)::HUGEINT
    FROM service_invoices
    UNION ALL
    SELECT 'receipts', receipt_vid, idd, fetch_status, fetch_message, is_delete,
           person_ref, 'person_vid', NULL, receipt_date, coalesce(amount, 0)
    FROM receipts
) r
LEFT JOIN crm_ids c ON c.key_column = r.person_key AND c.key_value = r.person_ref
LEFT JOIN crm_ids p ON p.key_column = 'service_vid' AND p.key_value = r.product_vid
