-- uses: synced_rows, synced_tables
SELECT source_table, count(DISTINCT group_key) AS total,
       count(*) FILTER (is_newest AND fetch_status = 'SYNCED') AS synced,
       count(*) FILTER (is_newest AND fetch_status IS NULL) AS pending,
       count(*) FILTER (is_newest AND fetch_status = 'FAILED') AS failed,
       count(*) FILTER (is_newest AND fetch_status = 'SKIPPED') AS skipped,
       count(*) FILTER (fetch_status = 'SUPERSEDED') AS superseded
FROM synced_tables
LEFT JOIN (SELECT *, idd = max(idd) OVER (PARTITION BY source_table, group_key) AS is_newest FROM synced_rows)
    USING (source_table)
GROUP BY source_table
