-- uses: synced_rows, synced_tables
SELECT source_table,
       CASE WHEN coalesce(target_value, '') = '' THEN 'unset'
            WHEN regexp_full_match(target_value, '[0-9]+') THEN 'active' ELSE 'invalid' END AS setting,
       count(*) FILTER (NOT in_scope) AS rows_below,
       count(*) FILTER (NOT in_scope AND is_pending) AS pending_below,
       count(DISTINCT group_key) FILTER (in_scope AND is_pending) AS open_groups,
       count(DISTINCT group_key) FILTER (is_pending) - open_groups AS lost_groups
FROM synced_tables
LEFT JOIN synced_rows USING (source_table)
LEFT JOIN id_mappings ON map_type = 'MinimumIddFilter' AND source_id = source_table
GROUP BY source_table, target_value
