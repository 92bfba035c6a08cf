-- uses: synced_rows, money_rows, invoice_lines
WITH newest AS (
    SELECT * FROM synced_rows WHERE record_key IS NOT NULL
    QUALIFY idd = max(idd) OVER (PARTITION BY source_table, record_key) AND fetch_status = 'FAILED' AND in_scope
)
SELECT source_table, record_key, idd,
       CASE WHEN fetch_message LIKE 'Dependency not met%' THEN 'dependency'
            WHEN fetch_message LIKE 'Invoice has no items%' THEN 'lines'
            WHEN fetch_message LIKE 'API Error (5%' THEN 'server' END AS cause
FROM money_rows SEMI JOIN newest USING (source_table, idd)
WHERE cause IS NOT NULL AND contact_id IS NOT NULL
  AND CASE source_table
          WHEN 'service_invoices' THEN product_id IS NOT NULL
          WHEN 'invoice_headers'
          THEN (SELECT bool_and(l.product_id IS NOT NULL) FROM invoice_lines l WHERE l.invoice_vid = record_key)
          ELSE true END
