-- uses: replies
SELECT *
FROM replies
WHERE record_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_table, record_key, call_type ORDER BY response_id DESC) = 1
