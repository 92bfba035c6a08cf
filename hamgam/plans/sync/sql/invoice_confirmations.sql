-- uses: answers, jalali_months
WITH last_tries AS (
    SELECT * FROM answers
    WHERE source_table IN ('invoice_headers', 'service_invoices') AND call_type IN ('create', 'edit')
    QUALIFY row_number() OVER (PARTITION BY source_table, record_key ORDER BY response_id DESC) = 1
)
SELECT source_table, record_key, [returned_id] AS invoice_ids, 3 AS invoice_status,
       printf('%02d_%02d_%04d %s', m, answered_at::DATE - first_day + 1, y, strftime(answered_at, '%H:%M')) AS sell_date,
       EXISTS (FROM answers c
               WHERE c.source_table = t.source_table AND c.record_key = t.record_key
                 AND c.call_type = 'confirm' AND c.ok) AS is_confirmed
FROM last_tries t
ASOF LEFT JOIN jalali_months ON answered_at >= first_day::TIMESTAMP
WHERE returned_id IS NOT NULL
