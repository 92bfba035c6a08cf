-- uses: exchanges, checked_products, checked_store_invoices, checked_service_invoices
SELECT source_table, record_key, known_id AS lost_id, returned_id AS new_id,
       CASE WHEN response_id IS NULL THEN 'to send' WHEN new_id IS NULL THEN 'refused' ELSE 'recreated' END AS progress,
       CASE WHEN progress = 'to send' THEN refusal[2] END AS held_by
FROM exchanges
JOIN (
    SELECT 'services' AS source_table, idd, refusal FROM checked_products
    UNION ALL
    SELECT 'invoice_headers', idd, refusal FROM checked_store_invoices
    UNION ALL
    SELECT 'service_invoices', idd, refusal FROM checked_service_invoices
) USING (source_table, idd)
WHERE known_id IS NOT NULL AND call_type = 'create'
