-- uses: log_entries
WITH mentions AS (
    SELECT *, true AS has_failed, unnest(doc ->> '$.failed_items[*].item') AS item FROM log_entries
    UNION ALL
    SELECT *, false, unnest(doc ->> '$.skipped_items[*].item') FROM log_entries
)
SELECT job_id, regexp_extract(item, '\(PK: ([0-9a-fA-F-]{36})\)$', 1) AS record_key,
       count(DISTINCT log_id) AS runs,
       count(DISTINCT log_id) FILTER (has_failed) AS failed_runs,
       count(DISTINCT log_id) FILTER (NOT has_failed) AS skipped_runs,
       min(logged_at) AS first_seen, max(logged_at) AS last_seen
FROM mentions
WHERE record_key <> ''
GROUP BY job_id, record_key
HAVING runs >= 2
