-- uses: settings
WITH products AS (
    SELECT service_vid AS product_vid, target_id AS product_id FROM services
    QUALIFY row_number() OVER (PARTITION BY service_vid ORDER BY idd DESC) = 1
), sales AS (
    SELECT DISTINCT product_id, invoice_vid, item_key
    FROM (
        SELECT invoice_vid, item_vid AS item_key, product_vid FROM invoice_items WHERE is_delete IS NULL
        UNION ALL
        SELECT invoice_vid, invoice_vid, product_vid FROM service_invoices
    )
    JOIN products USING (product_vid)
    WHERE invoice_vid IS NOT NULL AND item_key IS NOT NULL
)
SELECT product_id, product_title, row_number() OVER (ORDER BY product_title, product_id) AS list_number,
       (SELECT deals_enabled FROM settings) AND coalesce(funnel_level_id <> 0, false) AS is_active,
       (SELECT count(*) FROM sales s WHERE s.product_id = t.product_id) AS sold,
       (SELECT count(*) FROM sales s ANTI JOIN deal_links USING (invoice_vid, item_key)
        WHERE s.product_id = t.product_id) AS unlinked
FROM deal_triggers t
