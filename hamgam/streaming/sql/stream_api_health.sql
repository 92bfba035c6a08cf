SELECT answered_at::DATE AS call_day, call_type, count(*) AS calls,
       count(*) FILTER (status_code BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (status_code >= 500) AS server_errors,
       count(*) FILTER (status_code IS NULL) AS network_errors,
       sum(elapsed_ms)::BIGINT AS total_ms, max(elapsed_ms) AS max_ms
FROM (SELECT DISTINCT * FROM api_responses)
GROUP BY ALL
