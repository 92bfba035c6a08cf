SELECT 'memberships' AS source_table, person_vid AS group_key, member_vid AS record_key,
       idd, target_id, fetch_status, fetch_message
FROM memberships
UNION ALL
SELECT 'services', service_vid, service_vid, idd, target_id, fetch_status, fetch_message FROM services
UNION ALL
SELECT 'invoice_headers', invoice_vid, invoice_vid, idd, target_id, fetch_status, fetch_message FROM invoice_headers
UNION ALL
SELECT 'service_invoices', invoice_vid, invoice_vid, idd, target_id, fetch_status, fetch_message FROM service_invoices
UNION ALL
SELECT 'receipts', receipt_vid, receipt_vid, idd, target_id, fetch_status, fetch_message FROM receipts
UNION ALL
SELECT 'invoice_items', item_vid, item_vid, idd, target_id, fetch_status, fetch_message FROM invoice_items
