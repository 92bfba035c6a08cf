-- uses: synced_rows
SELECT source_table, group_key, record_key, idd, fetch_status, fetch_message,
       first_value(CASE WHEN has_real_id THEN target_id END) OVER (g ORDER BY has_real_id DESC, idd DESC) AS known_id,
       count(*) OVER g AS versions,
       max(idd) OVER g AS newest_idd
FROM synced_rows
WHERE in_scope AND group_key IS NOT NULL
WINDOW g AS (PARTITION BY source_table, group_key)
QUALIFY is_pending AND row_number() OVER (g ORDER BY is_pending DESC, idd DESC) = 1
