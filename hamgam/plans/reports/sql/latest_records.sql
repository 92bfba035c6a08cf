-- uses: source_rows
SELECT source_table, record_key, idd, target_id, fetch_status, count(*) OVER record AS versions,
       coalesce(target_id, 0) = 0 AND count(*) FILTER (target_id NOT IN (0, 1)) OVER record > 0 AS hides_id
FROM source_rows
WHERE record_key IS NOT NULL
WINDOW record AS (PARTITION BY source_table, record_key)
QUALIFY idd = max(idd) OVER record
