-- uses: synced_rows
WITH requests AS (
    SELECT *, row_number() OVER (PARTITION BY request_type, subject, record_key ORDER BY request_id) = 1 AS is_first
    FROM operator_requests
    WHERE request_type IN ('retry', 'ignore')
)
SELECT request_id, request_type, count(idd) AS versions, max(idd) AS newest_idd,
       first(fetch_status ORDER BY idd DESC) AS newest_status,
       count(*) FILTER (is_first AND fetch_status = if(request_type = 'retry', 'FAILED', 'SKIPPED')) AS rows_affected
FROM requests q
LEFT JOIN synced_rows r ON r.source_table = q.subject AND r.record_key = q.record_key
GROUP BY request_id, request_type
