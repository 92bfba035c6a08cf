-- uses: source_rows
SELECT r.*,
       r.fetch_status IS NULL OR r.fetch_status = 'SKIPPED' AS is_pending,
       coalesce(r.target_id NOT IN (0, 1), false) AS has_real_id,
       coalesce(r.idd >= try_cast(s.target_value AS HUGEINT), true) AS in_scope
FROM source_rows r
LEFT JOIN id_mappings s
  ON s.map_type = 'MinimumIddFilter' AND s.source_id = r.source_table AND regexp_full_match(s.target_value, '[0-9]+')
WHERE r.source_table <> 'invoice_items'
