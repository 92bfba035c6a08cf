-- uses: synced_rows
SELECT source_table, idd,
       CASE request_type WHEN 'retry' THEN NULL WHEN 'ignore' THEN 'IGNORED' ELSE fetch_status END AS fetch_status,
       CASE request_type WHEN 'retry' THEN 'Retrying as per user request' WHEN 'ignore' THEN 'Manually ignored by user'
            ELSE fetch_message END AS fetch_message,
       request_type IS NOT NULL AS changed
FROM synced_rows r
LEFT JOIN (SELECT DISTINCT request_type, subject, record_key FROM operator_requests) q
  ON q.subject = r.source_table AND q.record_key = r.record_key
 AND q.request_type = CASE r.fetch_status WHEN 'FAILED' THEN 'retry' WHEN 'SKIPPED' THEN 'ignore' END
