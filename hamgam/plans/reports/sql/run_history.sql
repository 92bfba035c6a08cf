-- uses: log_entries
SELECT s.log_id, s.job_id, s.logged_at AS started_at, coalesce(e.run_status, 'UNFINISHED') AS outcome,
       e.logged_at AS ended_at, e.duration_s,
       CASE WHEN json_type(e.doc, '$.synced_items') = 'ARRAY'
            THEN json_array_length(e.doc, '$.synced_items') END::INTEGER AS synced_items,
       CASE WHEN json_type(e.doc, '$.failed_items') = 'ARRAY'
            THEN json_array_length(e.doc, '$.failed_items') END::INTEGER AS failed_items,
       CASE WHEN json_type(e.doc, '$.skipped_items') = 'ARRAY'
            THEN json_array_length(e.doc, '$.skipped_items') END::INTEGER AS skipped_items
FROM log_entries s
LEFT JOIN log_entries e ON e.job_id = s.job_id AND e.place = s.place + 1 AND e.run_status <> 'STARTED'
WHERE s.run_status = 'STARTED'
