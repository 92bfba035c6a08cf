-- uses: synced_rows
SELECT source_table, fetch_status, idd, record_key, fetch_message,
       row_number() OVER (list ORDER BY idd DESC) AS list_number,
       (list_number + 14) // 15 AS page, count(*) OVER list AS total, (total + 14) // 15 AS pages
FROM synced_rows
WHERE fetch_status IN ('FAILED', 'SKIPPED')
WINDOW list AS (PARTITION BY source_table, fetch_status)
QUALIFY page <= 2
