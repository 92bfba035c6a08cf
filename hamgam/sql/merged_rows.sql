SELECT source_table, idd, old_row, coalesce(new_row, old_row) AS merged,
       merged ->> group_column AS group_key, merged ->> key_column AS record_key,
       coalesce([name FOR name IN list_sort(json_keys(new_row))
                 IF old_row IS NOT NULL AND name NOT IN ('target_id', 'fetch_status', 'fetch_message')
                    AND (old_row ->> name) IS DISTINCT FROM (new_row ->> name)], []) AS changed_columns,
       CASE WHEN old_row IS NULL THEN 'inserted'
            WHEN len(changed_columns) > 0 THEN 'corrected'
            ELSE 'unchanged' END AS change_type,
       (coalesce(old_row, new_row) ->> 'target_id')::BIGINT AS target_id,
       coalesce(old_row, new_row) ->> 'fetch_status' AS fetch_status,
       coalesce(old_row, new_row) ->> 'fetch_message' AS fetch_message
FROM (
    SELECT 'memberships' AS source_table, 'person_vid' AS group_column, 'member_vid' AS key_column, idd,
           CASE WHEN t.idd IS NOT NULL THEN to_json(t) END AS old_row, to_json(n.memberships) AS new_row
    FROM memberships t
    FULL JOIN (
        FROM next_rows WHERE source_table = 'memberships' AND next_rows.memberships IS NOT NULL
        QUALIFY read_id = max(read_id) OVER (PARTITION BY idd)
    ) n USING (idd)
    UNION ALL
    SELECT 'services' AS source_table, 'service_vid' AS group_column, 'service_vid' AS key_column, idd,
           CASE WHEN t.idd IS NOT NULL THEN to_json(t) END AS old_row, to_json(n.services) AS new_row
    FROM services t
    FULL JOIN (
        FROM next_rows WHERE source_table = 'services' AND next_rows.services IS NOT NULL
        QUALIFY read_id = max(read_id) OVER (PARTITION BY idd)
    ) n USING (idd)
    UNION ALL
    SELECT 'invoice_headers' AS source_table, 'invoice_vid' AS group_column, 'invoice_vid' AS key_column, idd,
           CASE WHEN t.idd IS NOT NULL THEN to_json(t) END AS old_row, to_json(n.invoice_headers) AS new_row
    FROM invoice_headers t
    FULL JOIN (
        FROM next_rows WHERE source_table = 'invoice_headers' AND next_rows.invoice_headers IS NOT NULL
        QUALIFY read_id = max(read_id) OVER (PARTITION BY idd)
    ) n USING (idd)
    UNION ALL
    SELECT 'service_invoices' AS source_table, 'invoice_vid' AS group_column, 'invoice_vid' AS key_column, idd,
           CASE WHEN t.idd IS NOT NULL THEN to_json(t) END AS old_row, to_json(n.service_invoices) AS new_row
    FROM service_invoices t
    FULL JOIN (
        FROM next_rows WHERE source_table = 'service_invoices' AND next_rows.service_invoices IS NOT NULL
        QUALIFY read_id = max(read_id) OVER (PARTITION BY idd)
    ) n USING (idd)
    UNION ALL
    SELECT 'receipts' AS source_table, 'receipt_vid' AS group_column, 'receipt_vid' AS key_column, idd,
           CASE WHEN t.idd IS NOT NULL THEN to_json(t) END AS old_row, to_json(n.receipts) AS new_row
    FROM receipts t
    FULL JOIN (
        FROM next_rows WHERE source_table = 'receipts' AND next_rows.receipts IS NOT NULL
        QUALIFY read_id = max(read_id) OVER (PARTITION BY idd)
    ) n USING (idd)
    UNION ALL
    SELECT 'invoice_items' AS source_table, 'item_vid' AS group_column, 'item_vid' AS key_column, idd,
           CASE WHEN t.idd IS NOT NULL THEN to_json(t) END AS old_row, to_json(n.invoice_items) AS new_row
    FROM invoice_items t
    FULL JOIN (
        FROM next_rows WHERE source_table = 'invoice_items' AND next_rows.invoice_items IS NOT NULL
        QUALIFY read_id = max(read_id) OVER (PARTITION BY idd)
    ) n USING (idd)
)
