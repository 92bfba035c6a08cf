SELECT 'live_lines' AS fetch_name, idd, item_vid AS record_key
FROM invoice_items WHERE is_delete IS NULL AND unit_ref IN (2, 3) AND product_type <> 1
UNION ALL
SELECT 'deleted_receipts', idd, receipt_vid FROM receipts WHERE is_delete AND fetch_status IS NULL
UNION ALL
(SELECT 'last_failures', idd, invoice_vid FROM invoice_headers WHERE fetch_status = 'FAILED' ORDER BY idd DESC LIMIT 100)
UNION ALL
SELECT 'unsynced_members', idd, member_vid FROM memberships WHERE gender = 1 AND fetch_status <> 'SYNCED'
