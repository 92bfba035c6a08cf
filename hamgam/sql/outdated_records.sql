-- uses: merged_rows
WITH scoped AS (
    SELECT r.*, coalesce(r.idd >= try_cast(s.target_value AS HUGEINT), true) AS in_scope
    FROM merged_rows r
    LEFT JOIN id_mappings s
      ON s.map_type = 'MinimumIddFilter' AND s.source_id = source_table AND regexp_full_match(s.target_value, '[0-9]+')
    WHERE source_table <> 'invoice_items' AND group_key IS NOT NULL
), settled AS (
    SELECT * FROM scoped
    WINDOW g AS (PARTITION BY source_table, group_key)
    QUALIFY idd = max(idd) OVER g AND fetch_status = 'SYNCED' AND in_scope
        AND NOT bool_or(in_scope AND coalesce(fetch_status, 'SKIPPED') = 'SKIPPED') OVER g
), lines AS (
    SELECT idd, change_type,
           CASE WHEN (old_row ->> 'is_delete') IS NULL THEN old_row ->> 'invoice_vid' END AS old_invoice,
           CASE WHEN (merged ->> 'is_delete') IS NULL THEN merged ->> 'invoice_vid' END AS new_invoice
    FROM merged_rows
    WHERE source_table = 'invoice_items'
), compared AS (
    SELECT 'invoice_headers' AS source_table, coalesce(b.old_invoice, a.new_invoice) AS group_key,
           count(*) FILTER (b.idd IS NULL) AS added, count(*) FILTER (a.idd IS NULL) AS removed,
           count(*) FILTER (b.change_type = 'corrected' AND a.idd IS NOT NULL) AS corrected
    FROM lines b FULL JOIN lines a ON a.idd = b.idd AND a.new_invoice = b.old_invoice
    GROUP BY ALL
)
SELECT source_table, group_key, record_key, idd, target_id, change_type = 'corrected' AS row_corrected,
       coalesce(added, 0) AS lines_added, coalesce(removed, 0) AS lines_removed,
       coalesce(corrected, 0) AS lines_corrected
FROM settled LEFT JOIN compared USING (source_table, group_key)
WHERE row_corrected OR lines_added + lines_removed + lines_corrected > 0
