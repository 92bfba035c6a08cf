WITH requests AS (
    SELECT request_id, subject AS map_type, json_extract(if(json_valid(body), body, NULL), '$.mappings[*]') AS entries
    FROM operator_requests
    WHERE request_type = 'save_mappings'
      AND subject IN ('SystemSettings', 'Defaults', 'MinimumIddFilter', 'Gender', 'ProductType',
                      'Organization', 'CreatorUser', 'ProductUnit', 'RecognitionMethods', 'ReceiptAccount')
), edits AS (
    SELECT map_type, entry ->> '$.source_id' AS source_id, entry ->> '$.source_name' AS source_name,
           entry ->> '$.target_value' AS target_value
    FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM requests)
    WHERE source_id <> ''
    QUALIFY row_number() OVER (PARTITION BY map_type, source_id ORDER BY request_id DESC, place DESC) = 1
)
SELECT map_type, source_id, source_name, target_value, 'kept' AS change_type
FROM id_mappings ANTI JOIN edits USING (map_type, source_id)
UNION ALL
SELECT map_type, source_id, e.source_name, e.target_value, if(mapping_id IS NULL, 'inserted', 'updated')
FROM edits e LEFT JOIN id_mappings USING (map_type, source_id)
WHERE e.target_value <> ''
