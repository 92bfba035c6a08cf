-- uses: synced_rows
SELECT source_table, fetch_status, idd, nullif(record_key, '') AS record_key, nullif(fetch_message, '') AS fetch_message,
       row_number() OVER (PARTITION BY source_table, fetch_status ORDER BY idd DESC) AS line_number
FROM synced_rows
WHERE fetch_status IN ('FAILED', 'SKIPPED')
