-- uses: invoice_outcomes
SELECT s.invoice_vid, s.invoice_vid AS item_key,
       printf('فرصت فروش برای محصول: %s - از فاکتور شماره: خدمات',
              coalesce(nullif(s.service_title, ''), 'نامشخص')) AS title,
       try((trunc(s.unit_price)::HUGEINT * s.quantity)::DECIMAL(38, 0)) AS amount,
       t.funnel_level_id, s.contact_id, s.product_id, s.owner_id, a.deal_id
FROM invoice_outcomes o
JOIN checked_service_invoices s ON o.source_table = 'service_invoices' AND s.idd = o.idd
JOIN deal_triggers t ON t.product_id = s.product_id
LEFT JOIN answers a ON a.source_table = 'service_invoices' AND a.call_type = 'deal' AND a.record_key = s.invoice_vid
WHERE (SELECT deals_enabled FROM settings) AND o.verdict[1] = 'SYNCED' AND t.funnel_level_id <> 0
  AND s.unit_price IS NOT NULL AND s.quantity IS NOT NULL
  AND NOT EXISTS (FROM deal_links k WHERE k.invoice_vid = s.invoice_vid AND k.item_key = s.invoice_vid)
