-- uses: mappings, discovered
WITH uses AS (
    FROM discovered
    UNION ALL SELECT 'Gender', gender::VARCHAR, 1 FROM memberships
    UNION ALL SELECT 'ProductType', product_type::VARCHAR, 1 FROM services
    UNION ALL SELECT 'ProductUnit', unit_ref::VARCHAR, 1 FROM services
    UNION ALL SELECT 'ProductCategory', service_group, 1 FROM services
    UNION ALL SELECT 'Defaults', 'DefaultCityID', 1 FROM memberships
    UNION ALL SELECT 'Defaults', 'HostWarehouseID', 1 FROM invoice_headers
    UNION ALL SELECT 'Defaults', 'HostWarehouseID', 1 FROM service_invoices
    UNION ALL SELECT 'Defaults', 'DefaultReceiptAccountID', 1 FROM receipts
    UNION ALL
    SELECT 'BankAccount', id::VARCHAR, occurrences
    FROM discovered JOIN mappings USING (map_type, source_id)
    WHERE map_type = 'Organization'
), counted AS (
    SELECT map_type, source_id, sum(occurrences)::BIGINT AS n FROM uses GROUP BY ALL
)
SELECT map_type, source_id, target_value, coalesce(n, 0) AS occurrences,
       CASE WHEN target_value = '' THEN 'empty' WHEN id IS NULL THEN 'not an integer' ELSE 'unused' END AS fault
FROM mappings
LEFT JOIN counted USING (map_type, source_id)
WHERE map_type IN ('ProductCategory', 'BankAccount') AND id IS NULL
   OR map_type IN ('Organization', 'CreatorUser', 'ProductUnit', 'RecognitionMethods', 'ReceiptAccount', 'Gender',
                   'ProductType', 'Defaults') AND (id IS NULL OR n IS NULL)
