-- uses: units, mappings, answers
SELECT s.*, u.known_id, t.id AS type_id, n.id AS unit_id, coalesce(c.id, a.returned_id) AS category_id,
       CASE WHEN c.id IS NOT NULL THEN 'existing'
            WHEN a.response_id IS NULL THEN 'to create'
            WHEN a.returned_id IS NOT NULL THEN 'created'
            ELSE 'failed' END AS resolution,
       CASE WHEN coalesce(service_group, '') = '' OR resolution = 'failed' THEN ['FAILED', 'category']
            WHEN resolution = 'to create' THEN ['WAITING', 'category']
            WHEN t.target_value IS NULL THEN ['SKIPPED', 'ProductType']
            WHEN n.target_value IS NULL THEN ['SKIPPED', 'ProductUnit']
            WHEN t.id IS NULL OR n.id IS NULL THEN ['FAILED', 'value'] END AS refusal
FROM units u
JOIN services s ON u.source_table = 'services' AND s.idd = u.idd
LEFT JOIN mappings c ON c.map_type = 'ProductCategory' AND c.source_id = s.service_group
LEFT JOIN mappings t ON t.map_type = 'ProductType' AND t.source_id = s.product_type::VARCHAR
LEFT JOIN mappings n ON n.map_type = 'ProductUnit' AND n.source_id = s.unit_ref::VARCHAR
LEFT JOIN answers a ON a.source_table = 'services' AND a.call_type = 'category' AND a.record_key = s.service_group
