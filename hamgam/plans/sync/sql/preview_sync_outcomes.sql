-- uses: all_outcomes
SELECT job_id, call_type, outcome, reason, count(*) AS units
FROM all_outcomes
GROUP BY ALL
