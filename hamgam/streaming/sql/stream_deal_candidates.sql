-- uses: invoice_lines, settings
SELECT DISTINCT invoice_vid, item_vid, product_id, funnel_level_id
FROM invoice_lines l JOIN deal_triggers USING (product_id)
WHERE (SELECT deals_enabled FROM settings) AND funnel_level_id <> 0 AND invoice_vid IS NOT NULL AND item_vid IS NOT NULL
  AND NOT EXISTS (FROM deal_links k WHERE k.invoice_vid = l.invoice_vid AND k.item_key = l.item_vid)
