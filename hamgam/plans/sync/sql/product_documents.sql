-- uses: checked_products
SELECT service_vid, known_id AS product_id, title, category_id, type_id, unit_id, price AS sell_price,
       nullif(product_code, 0)::VARCHAR AS short_code, 0::BIGINT AS buy_price, 0::BIGINT AS end_price
FROM checked_products
WHERE refusal IS NULL
