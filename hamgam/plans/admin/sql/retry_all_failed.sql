-- uses: synced_rows
SELECT source_table, idd,
       if(changed, NULL, fetch_status) AS fetch_status,
       if(changed, 'Retrying all as per user request', fetch_message) AS fetch_message,
       changed
FROM (SELECT *, fetch_status IS NOT DISTINCT FROM 'FAILED' AS changed FROM synced_rows)
