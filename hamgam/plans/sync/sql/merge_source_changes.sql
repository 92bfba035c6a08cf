-- uses: merged_rows
SELECT source_table, idd, record_key, change_type, changed_columns, target_id, fetch_status, fetch_message
FROM merged_rows
