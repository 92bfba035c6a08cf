-- uses: checked_products
SELECT service_group AS title, count(*) AS units, resolution, category_id
FROM checked_products
WHERE service_group <> ''
GROUP BY service_group, resolution, category_id
