-- uses: units
SELECT DISTINCT source_table, group_key, map_type, source_id
FROM units
JOIN (
    SELECT 'memberships' AS source_table, idd, 'Gender' AS map_type, gender::VARCHAR AS source_id FROM memberships
    UNION ALL SELECT 'services', idd, 'ProductType', product_type::VARCHAR FROM services
    UNION ALL SELECT 'services', idd, 'ProductUnit', unit_ref::VARCHAR FROM services
    UNION ALL SELECT 'service_invoices', idd, 'Organization', organization_vid FROM service_invoices
    UNION ALL SELECT 'service_invoices', idd, 'CreatorUser', creator_vid FROM service_invoices
    UNION ALL SELECT 'service_invoices', idd, 'ProductUnit', unit_ref::VARCHAR FROM service_invoices
    UNION ALL SELECT 'invoice_headers', idd, 'Organization', organization_vid FROM invoice_headers
    UNION ALL SELECT 'invoice_headers', idd, 'CreatorUser', creator_vid FROM invoice_headers
    UNION ALL SELECT 'invoice_headers', h.idd, 'ProductUnit', i.unit_ref::VARCHAR
              FROM invoice_headers h JOIN invoice_items i USING (invoice_vid) WHERE i.is_delete IS NULL
) needs USING (source_table, idd)
ANTI JOIN id_mappings USING (map_type, source_id)
