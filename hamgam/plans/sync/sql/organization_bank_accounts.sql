-- uses: units, mappings
SELECT o.id AS organization_id, count(DISTINCT organization_vid) AS branches, count(*) AS open_invoices,
       b.id AS bank_account_id
FROM (
    SELECT 'invoice_headers' AS source_table, idd, organization_vid FROM invoice_headers
    UNION ALL
    SELECT 'service_invoices', idd, organization_vid FROM service_invoices
)
JOIN units USING (source_table, idd)
JOIN mappings o ON o.map_type = 'Organization' AND o.source_id = organization_vid AND o.id IS NOT NULL
LEFT JOIN mappings b ON b.map_type = 'BankAccount' AND b.source_id = o.id::VARCHAR
GROUP BY o.id, b.id
