-- uses: invoice_outcomes
SELECT l.invoice_vid, l.item_vid AS item_key,
       printf('فرصت فروش برای محصول: %s - از فاکتور شماره: %s',
              coalesce(nullif(l.title, ''), 'نامشخص'),
              coalesce(nullif(h.title, ''), 'خدمات')) AS title,
       (l.unit_price::HUGEINT * l.quantity)::DECIMAL(38, 0) AS amount,
       t.funnel_level_id, h.contact_id, l.product_id, h.owner_id, a.deal_id
FROM invoice_outcomes o
JOIN checked_store_invoices h ON o.source_table = 'invoice_headers' AND h.idd = o.idd
JOIN invoice_lines l ON l.invoice_vid = h.invoice_vid
JOIN deal_triggers t ON t.product_id = l.product_id
LEFT JOIN answers a ON a.source_table = 'invoice_items' AND a.call_type = 'deal' AND a.record_key = l.item_vid
WHERE (SELECT deals_enabled FROM settings) AND o.verdict[1] = 'SYNCED' AND t.funnel_level_id <> 0
  AND l.item_vid IS NOT NULL AND l.unit_price IS NOT NULL AND l.quantity IS NOT NULL
  AND NOT EXISTS (FROM deal_links k WHERE k.invoice_vid = l.invoice_vid AND k.item_key = l.item_vid)
QUALIFY row_number() OVER (PARTITION BY l.invoice_vid, l.item_vid ORDER BY l.idd) = 1
