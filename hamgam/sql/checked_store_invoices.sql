-- uses: units, mappings, settings, crm_ids, invoice_lines
SELECT h.*, u.known_id, c.id AS contact_id, o.id AS organization_id, w.id AS owner_id, warehouse_id,
       b.id AS bank_account_id,
       CASE WHEN NOT EXISTS (FROM invoice_lines l WHERE l.invoice_vid = h.invoice_vid) THEN ['FAILED', 'lines']
            WHEN c.id IS NULL THEN ['FAILED', 'contact']
            WHEN o.id IS NULL THEN [if(o.target_value IS NULL, 'SKIPPED', 'FAILED'), 'Organization']
            WHEN w.id IS NULL THEN [if(w.target_value IS NULL, 'SKIPPED', 'FAILED'), 'CreatorUser']
            WHEN warehouse_id IS NULL THEN [if(warehouse_text IS NULL, 'SKIPPED', 'FAILED'), 'HostWarehouseID']
            WHEN b.id IS NULL THEN ['FAILED', 'BankAccount']
            ELSE (SELECT CASE WHEN product_id IS NULL THEN ['FAILED', 'product']
                              ELSE [if(unit_text IS NULL, 'SKIPPED', 'FAILED'), 'ProductUnit'] END
                  FROM invoice_lines l
                  WHERE l.invoice_vid = h.invoice_vid AND (product_id IS NULL OR unit_id IS NULL)
                  ORDER BY l.idd LIMIT 1) END AS refusal
FROM units u
JOIN invoice_headers h ON u.source_table = 'invoice_headers' AND h.idd = u.idd
JOIN settings ON true
LEFT JOIN crm_ids c ON c.key_column = buyer_key AND c.key_value = h.person_ref
LEFT JOIN mappings o ON o.map_type = 'Organization' AND o.source_id = h.organization_vid
LEFT JOIN mappings w ON w.map_type = 'CreatorUser' AND w.source_id = h.creator_vid
LEFT JOIN mappings b ON b.map_type = 'BankAccount' AND b.source_id = o.id::VARCHAR
