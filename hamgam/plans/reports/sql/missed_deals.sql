-- uses: settings, crm_ids, answers
WITH sold AS (
    SELECT 'invoice_items' AS source_table, invoice_vid, item_vid AS item_key, idd, product_vid,
           unit_price IS NOT NULL AND quantity IS NOT NULL AS is_priced
    FROM invoice_items
    WHERE is_delete IS NULL AND item_vid IS NOT NULL
      AND invoice_vid IN (SELECT invoice_vid FROM invoice_headers WHERE fetch_status = 'SYNCED')
    UNION ALL
    SELECT 'service_invoices', invoice_vid, invoice_vid, idd, product_vid,
           unit_price IS NOT NULL AND quantity IS NOT NULL
    FROM service_invoices
    WHERE invoice_vid IN (SELECT invoice_vid FROM service_invoices WHERE fetch_status = 'SYNCED')
), sales AS (
    SELECT source_table, invoice_vid, item_key,
           arg_min(t.product_id, idd) AS product_id, bool_or(is_priced) AS is_priced
    FROM sold
    JOIN crm_ids p ON p.key_column = 'service_vid' AND p.key_value = product_vid
    JOIN deal_triggers t ON t.product_id = p.id AND t.funnel_level_id <> 0
    WHERE (SELECT deals_enabled FROM settings)
    GROUP BY source_table, invoice_vid, item_key
)
SELECT s.source_table, invoice_vid, item_key, product_id,
       CASE WHEN a.deal_id IS NOT NULL THEN 'link missing'
            WHEN a.response_id IS NOT NULL THEN 'refused'
            WHEN NOT is_priced THEN 'no price'
            ELSE 'never sent' END AS cause
FROM (FROM sales ANTI JOIN deal_links USING (invoice_vid, item_key)) s
LEFT JOIN answers a ON a.source_table = s.source_table AND a.record_key = s.item_key AND a.call_type = 'deal'
