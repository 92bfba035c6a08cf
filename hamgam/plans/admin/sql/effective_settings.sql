-- uses: hand_kept
SELECT map_type, source_id, coalesce(target_value, default_value) AS shown_value,
       CASE WHEN source_id = 'InvoicePersonLookupKey' THEN if(target_value = 'person_vid', 'person_vid', 'member_vid')
            WHEN source_id = 'DealCreationEnabled' THEN if(target_value = '1' AND EXISTS (FROM deal_triggers), '1', '0')
            WHEN map_type <> 'MinimumIddFilter' OR regexp_full_match(target_value, '[0-9]+') THEN target_value
       END AS used_value
FROM hand_kept LEFT JOIN id_mappings USING (map_type, source_id)
