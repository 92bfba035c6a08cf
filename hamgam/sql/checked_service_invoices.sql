-- uses: units, mappings, settings, crm_ids
SELECT s.*, u.known_id, c.id AS contact_id, o.id AS organization_id, w.id AS owner_id, warehouse_id,
       b.id AS bank_account_id, p.id AS product_id, n.id AS unit_id,
       CASE WHEN c.id IS NULL THEN ['FAILED', 'contact']
            WHEN p.id IS NULL THEN ['FAILED', 'product']
            WHEN o.id IS NULL THEN [if(o.target_value IS NULL, 'SKIPPED', 'FAILED'), 'Organization']
            WHEN w.id IS NULL THEN [if(w.target_value IS NULL, 'SKIPPED', 'FAILED'), 'CreatorUser']
            WHEN n.id IS NULL THEN [if(n.target_value IS NULL, 'SKIPPED', 'FAILED'), 'ProductUnit']
            WHEN warehouse_id IS NULL THEN [if(warehouse_text IS NULL, 'SKIPPED', 'FAILED'), 'HostWarehouseID']
            WHEN b.id IS NULL THEN ['FAILED', 'BankAccount'] END AS refusal
FROM units u
JOIN service_invoices s ON u.source_table = 'service_invoices' AND s.idd = u.idd
JOIN settings ON true
LEFT JOIN crm_ids c ON c.key_column = buyer_key AND c.key_value = s.person_ref
LEFT JOIN crm_ids p ON p.key_column = 'service_vid' AND p.key_value = s.product_vid
LEFT JOIN mappings o ON o.map_type = 'Organization' AND o.source_id = s.organization_vid
LEFT JOIN mappings w ON w.map_type = 'CreatorUser' AND w.source_id = s.creator_vid
LEFT JOIN mappings n ON n.map_type = 'ProductUnit' AND n.source_id = s.unit_ref::VARCHAR
LEFT JOIN mappings b ON b.map_type = 'BankAccount' AND b.source_id = o.id::VARCHAR
