-- uses: synced_rows
SELECT source_table, idd,
       if(changed, 'IGNORED', fetch_status) AS fetch_status,
       if(changed, 'Manually ignored all by user', fetch_message) AS fetch_message,
       changed
FROM (SELECT *, fetch_status IS NOT DISTINCT FROM 'SKIPPED' AS changed FROM synced_rows)
