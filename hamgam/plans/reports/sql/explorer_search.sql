WITH hits (source_table, column_name, row_id, cell_text) AS (
    SELECT 'memberships', 'mobile', idd, mobile FROM memberships WHERE regexp_matches(mobile, '1.4', 's')
    UNION ALL
    SELECT 'services', 'title', idd, title FROM services WHERE contains(title, 'zu')
    UNION ALL
    SELECT 'services', 'product_code', idd, product_code::VARCHAR FROM services WHERE contains(product_code::VARCHAR, '10')
    UNION ALL
    SELECT 'invoice_items', 'product_vid', idd, product_vid FROM invoice_items WHERE regexp_matches(product_vid, 'A.*-4F', 's')
    UNION ALL
    SELECT 'receipts', 'pay_method', idd, pay_method FROM receipts WHERE contains(pay_method, 'چک')
    UNION ALL
    SELECT 'sync_log', 'details', log_id, details FROM sync_log WHERE contains(details, 'API Error (5')
    UNION ALL
    SELECT 'id_mappings', 'map_type', mapping_id, map_type FROM id_mappings WHERE contains(map_type, 'Unit')
)
SELECT *, (row_number() OVER (list ORDER BY row_id) + 19) // 20 AS page,
       count(*) OVER list AS total, (total + 19) // 20 AS pages
FROM hits
WINDOW list AS (PARTITION BY source_table, column_name)
QUALIFY page <= 2
