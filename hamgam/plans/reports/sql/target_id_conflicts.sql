-- uses: synced_rows
SELECT *, count(*) OVER (PARTITION BY source_table, group_key) AS ids_of_group,
       count(*) OVER (PARTITION BY replace(source_table, 'service_invoices', 'invoice_headers'), target_id) AS groups_on_id
FROM (SELECT DISTINCT source_table, group_key, target_id FROM synced_rows WHERE group_key IS NOT NULL AND has_real_id)
QUALIFY ids_of_group > 1 OR groups_on_id > 1
