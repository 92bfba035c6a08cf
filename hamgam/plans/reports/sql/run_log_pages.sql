SELECT log_id, job_id, run_status, message, strftime(logged_at, '%a, %b %d, %Y at %I:%M %p UTC') AS shown_time,
       row_number() OVER (ORDER BY logged_at DESC, log_id DESC) AS list_number,
       (list_number + 14) // 15 AS page, count(*) OVER () AS total, (total + 14) // 15 AS pages
FROM sync_log
QUALIFY page <= 2
