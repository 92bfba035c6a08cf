WITH products AS (
    SELECT target_id AS product_id, title, service_group AS category FROM services WHERE target_id NOT IN (0, 1)
    QUALIFY idd = max(idd) OVER (PARTITION BY target_id)
), hits AS (
    SELECT '' AS search_text, * FROM products
    UNION ALL
    SELECT 'vor', * FROM products WHERE regexp_matches(title, '[vV][oO][rR]')
)
SELECT *, product_id IN (SELECT product_id FROM deal_triggers) AS is_trigger,
       (row_number() OVER (list ORDER BY product_id) + 19) // 20 AS page,
       count(*) OVER list AS total, (total + 19) // 20 AS pages
FROM hits
WINDOW list AS (PARTITION BY search_text)
QUALIFY page <= 2
