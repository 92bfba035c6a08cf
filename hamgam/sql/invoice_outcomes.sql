-- uses: exchanges, checked_store_invoices, checked_service_invoices
SELECT source_table, record_key AS invoice_vid, idd, call_type,
       CASE WHEN refusal IS NOT NULL THEN refusal
            WHEN response_id IS NULL THEN ['WAITING', call_type]
            WHEN NOT ok THEN ['FAILED', 'api']
            WHEN returned_id IS NULL THEN ['FAILED', 'no id']
            WHEN is_confirmed IS NULL THEN ['WAITING', 'confirm']
            WHEN NOT is_confirmed THEN ['FAILED', 'confirm']
            ELSE ['SYNCED', NULL] END AS verdict,
       CASE WHEN verdict[1] = 'SYNCED' OR verdict[2] = 'confirm' THEN returned_id ELSE known_id END AS target_id
FROM exchanges
JOIN (
    SELECT 'invoice_headers' AS source_table, idd, refusal FROM checked_store_invoices
    UNION ALL
    SELECT 'service_invoices', idd, refusal FROM checked_service_invoices
) USING (source_table, idd)
