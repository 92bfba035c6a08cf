-- uses: named_versions
SELECT key_column, key_value, nullif(target_id, 0) AS id, fetch_status
FROM named_versions
QUALIFY row_number() OVER (PARTITION BY key_column, key_value ORDER BY idd DESC) = 1
