-- uses: units
WITH eligible AS (
    SELECT source_table, group_key FROM synced_rows WHERE is_pending AND group_key IS NOT NULL
    INTERSECT
    SELECT source_table, group_key FROM synced_rows WHERE in_scope
), batch AS (
    SELECT *, (row_number() OVER (PARTITION BY source_table ORDER BY group_key))::INTEGER AS slot
    FROM eligible QUALIFY slot <= 200
)
SELECT source_table, group_key, slot, idd, r.fetch_status, u.versions IS NOT NULL AS is_unit
FROM synced_rows r
JOIN batch USING (source_table, group_key)
LEFT JOIN units u USING (source_table, group_key, idd)
WHERE in_scope
