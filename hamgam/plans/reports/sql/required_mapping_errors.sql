-- uses: mapping_gaps
SELECT DISTINCT source_table, group_key, map_type,
       CASE WHEN source_id IS NULL AND map_type IN ('Organization', 'CreatorUser')
            THEN printf('Cannot get mapping for type ''%s'' with a NULL source ID.', map_type)
            ELSE printf('No mapping found for type ''%s'' with source ID ''%s''.', map_type, coalesce(source_id, 'None'))
       END AS message
FROM mapping_gaps
