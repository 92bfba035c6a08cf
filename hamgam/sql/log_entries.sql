SELECT *, CASE WHEN json_valid(details) THEN details END AS doc,
       row_number() OVER (PARTITION BY job_id ORDER BY logged_at, log_id) AS place
FROM sync_log
