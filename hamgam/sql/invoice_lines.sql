-- uses: crm_ids, mappings
SELECT i.*, p.id AS product_id, m.target_value AS unit_text, m.id AS unit_id,
       row_number() OVER (PARTITION BY i.invoice_vid ORDER BY i.idd) AS place
FROM invoice_items i
LEFT JOIN crm_ids p ON p.key_column = 'service_vid' AND p.key_value = i.product_vid
LEFT JOIN mappings m ON m.map_type = 'ProductUnit' AND m.source_id = i.unit_ref::VARCHAR
WHERE i.is_delete IS NULL
