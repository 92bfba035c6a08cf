-- uses: units, money_rows
SELECT source_table, group_key, 'stale' AS risk, idd FROM units WHERE newest_idd > idd
UNION ALL
SELECT source_table, group_key, 'deleted', idd FROM units JOIN money_rows USING (source_table, idd) WHERE is_delete
UNION ALL
SELECT source_table, group_key, 'second income', idd FROM units WHERE source_table = 'receipts' AND known_id IS NOT NULL
UNION ALL
SELECT source_table, group_key, 'duplicate', idd FROM units
WHERE source_table = 'memberships' AND fetch_status = 'SKIPPED' AND fetch_message LIKE 'Skipped: Marked as a duplicate%'
UNION ALL
SELECT source_table, group_key, 'repeated line', idd FROM units
WHERE source_table = 'invoice_headers'
  AND (SELECT count(item_vid) > count(DISTINCT item_vid) FROM invoice_items
       WHERE invoice_vid = group_key AND is_delete IS NULL)
