SELECT map_type, source_id, count(*) AS occurrences
FROM (
    SELECT 'Organization' AS map_type, organization_vid AS source_id FROM invoice_headers
    UNION ALL SELECT 'Organization', organization_vid FROM service_invoices
    UNION ALL SELECT 'CreatorUser', creator_vid FROM invoice_headers
    UNION ALL SELECT 'CreatorUser', creator_vid FROM service_invoices
    UNION ALL SELECT 'ProductUnit', unit_ref::VARCHAR FROM invoice_items
    UNION ALL SELECT 'ProductUnit', unit_ref::VARCHAR FROM service_invoices
    UNION ALL SELECT 'RecognitionMethods', recognition_method FROM memberships
    UNION ALL SELECT 'ReceiptAccount', unnest([bank_account, bank_name, receive_type]) FROM receipts
)
WHERE source_id IS NOT NULL
GROUP BY ALL
