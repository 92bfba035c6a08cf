-- uses: replies, synced_rows
SELECT response_id, source_table, record_key, created_id, finding,
       EXISTS (FROM synced_rows r
               WHERE r.source_table = c.source_table AND r.record_key = c.record_key AND r.is_pending) AS is_pending
FROM (
    SELECT *,
           CASE WHEN source_table <> 'receipts' THEN returned_id
                WHEN ok AND json_type(doc, '$.addedIncomes[0].id') LIKE '%BIGINT'
                THEN nullif(try_cast(doc ->> '$.addedIncomes[0].id' AS BIGINT), 0) END AS created_id,
           CASE WHEN created_id IS NOT NULL THEN 'unrecorded id'
                WHEN ok AND (json_type(doc, '$.error') = 'VARCHAR' AND (doc ->> '$.error') <> '') IS NOT TRUE
                THEN 'no id'
                WHEN status_code IS NULL AND net_error = 'timeout' THEN 'timed out' END AS finding
    FROM replies
    WHERE call_type = 'create'
      AND source_table IN ('memberships', 'services', 'invoice_headers', 'service_invoices', 'receipts')
) c
WHERE finding IS NOT NULL
  AND NOT EXISTS (FROM synced_rows r
                  WHERE r.source_table = c.source_table AND r.target_id = c.created_id AND has_real_id)
