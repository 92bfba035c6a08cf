-- uses: mappings, settings
SELECT r.*,
       CASE WHEN m.target_value <> '' THEN 'mapped' WHEN default_account_text <> '' THEN 'default' ELSE 'none' END AS route,
       CASE route WHEN 'mapped' THEN m.id WHEN 'default' THEN default_account_id END AS account_id
FROM (
    SELECT *,
           CASE pay_method
               WHEN 'حواله' THEN bank_account
               WHEN 'چک' THEN bank_name
               WHEN 'نقد' THEN receive_type
           END AS route_value
    FROM receipts
) r
JOIN settings ON true
LEFT JOIN mappings m ON m.map_type = 'ReceiptAccount' AND m.source_id = nullif(r.route_value, '')
