-- uses: exchanges
SELECT source_table, group_key, record_key, call_type AS next_call, if(call_type = 'edit', known_id, NULL) AS target_id
FROM exchanges
WHERE response_id IS NULL
UNION ALL
SELECT source_table, group_key, record_key, 'confirm', returned_id
FROM exchanges
WHERE source_table IN ('invoice_headers', 'service_invoices') AND returned_id IS NOT NULL AND is_confirmed IS NULL
