-- uses: hand_kept
SELECT map_type, source_id, target_value, false AS seeded FROM id_mappings
UNION ALL
SELECT map_type, source_id, default_value, true FROM hand_kept ANTI JOIN id_mappings USING (map_type, source_id)
