-- uses: replies
SELECT response_id, source_table, record_key, returned_id AS invoice_id, answered_at AS accepted_at
FROM replies a
WHERE source_table IN ('invoice_headers', 'service_invoices') AND call_type IN ('create', 'edit')
  AND record_key IS NOT NULL AND returned_id IS NOT NULL
  AND NOT EXISTS (FROM replies c
                  WHERE c.call_type = 'confirm' AND c.ok AND c.source_table = a.source_table AND c.record_key = a.record_key
                    AND c.answered_at BETWEEN a.answered_at AND a.answered_at + INTERVAL 1 HOUR)
