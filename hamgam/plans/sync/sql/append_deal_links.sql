-- uses: answers
WITH opened AS (
    SELECT CASE source_table
               WHEN 'service_invoices' THEN record_key
               WHEN 'invoice_items'
               THEN (SELECT invoice_vid FROM invoice_items WHERE item_vid = record_key ORDER BY idd DESC LIMIT 1)
           END AS invoice_vid,
           record_key AS item_key, deal_id, answered_at, response_id
    FROM answers
    WHERE call_type = 'deal' AND deal_id IS NOT NULL
)
SELECT invoice_vid, item_key, deal_id, created_on, false AS is_new FROM deal_links
UNION ALL
SELECT invoice_vid, item_key, deal_id, answered_at, true
FROM opened ANTI JOIN deal_links USING (invoice_vid, item_key)
WHERE invoice_vid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY invoice_vid, item_key ORDER BY response_id DESC) = 1
