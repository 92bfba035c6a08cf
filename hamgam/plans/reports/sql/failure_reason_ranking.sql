-- uses: synced_rows
SELECT source_table, fetch_status, reason, count(*) AS row_count, count(DISTINCT record_key) AS records,
       max(idd) AS newest_idd,
       row_number() OVER (PARTITION BY source_table, fetch_status ORDER BY count(*) DESC, reason) AS reason_rank
FROM (SELECT *, coalesce(regexp_replace(fetch_message, '''.*?''', '?', 'gs'), '') AS reason FROM synced_rows)
WHERE fetch_status IN ('FAILED', 'SKIPPED')
GROUP BY source_table, fetch_status, reason
