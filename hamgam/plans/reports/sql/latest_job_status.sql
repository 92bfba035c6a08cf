-- uses: log_entries
SELECT job_id, last(run_status ORDER BY place) AS run_status, max(logged_at) AS logged_at,
       last(message ORDER BY place) AS message,
       max(logged_at) FILTER (place = last_success) AS last_success_at,
       count(*) FILTER (run_status = 'FAILURE' AND place > coalesce(last_success, 0)) AS failures_since
FROM (SELECT *, max(place) FILTER (run_status = 'SUCCESS') OVER (PARTITION BY job_id) AS last_success FROM log_entries)
GROUP BY job_id
