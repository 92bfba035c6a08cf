-- uses: units, money_rows, invoice_lines
WITH open_rows AS (
    SELECT * FROM money_rows SEMI JOIN units USING (source_table, idd)
), blocked (source_table, record_key, key_column, key_value) AS (
    SELECT source_table, record_key, person_key, person_ref FROM open_rows WHERE contact_id IS NULL
    UNION
    SELECT source_table, record_key, 'service_vid', product_vid FROM open_rows WHERE product_id IS NULL
    UNION
    SELECT source_table, record_key, 'service_vid', l.product_vid
    FROM open_rows JOIN invoice_lines l ON source_table = 'invoice_headers' AND l.invoice_vid = record_key
    WHERE l.product_id IS NULL
)
SELECT key_column, key_value, count(DISTINCT (source_table, record_key)) AS blocked_units,
       CASE WHEN count(idd) = 0 THEN 'unknown' WHEN bool_or(target_id NOT IN (0, 1)) THEN 'hidden'
            ELSE 'unsynced' END AS cause,
       first(fetch_status ORDER BY idd DESC) AS newest_status
FROM blocked LEFT JOIN named_versions USING (key_column, key_value)
WHERE key_value IS NOT NULL
GROUP BY key_column, key_value
