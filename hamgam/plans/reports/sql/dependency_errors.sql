-- uses: units, money_rows, invoice_lines
WITH judged AS (
    SELECT source_table, record_key,
           CASE WHEN source_table = 'invoice_headers' AND NOT EXISTS (FROM invoice_lines WHERE invoice_vid = record_key)
                THEN 'Invoice has no items, skipping.'
                WHEN contact_id IS NULL
                THEN printf('Dependency not met: Contact for %s ''%s'' has not been %s (missing target id).', person_key,
                            coalesce(person_ref, 'None'), if(source_table = 'receipts', 'synced or found', 'synced'))
                WHEN source_table = 'service_invoices' AND product_id IS NULL
                THEN printf('Dependency not met: Product for product_vid ''%s'' has not been synced (missing target id).',
                            coalesce(product_vid, 'None'))
                WHEN source_table = 'invoice_headers'
                THEN (SELECT printf('Dependency not met for item ''%s'': Product for product_vid ''%s'' has not been synced'
                                    || ' (missing target id).', coalesce(l.title, 'None'), coalesce(l.product_vid, 'None'))
                      FROM invoice_lines l
                      WHERE l.invoice_vid = record_key AND l.product_id IS NULL ORDER BY l.idd LIMIT 1)
           END AS message
    FROM money_rows SEMI JOIN units USING (source_table, idd)
)
SELECT * FROM judged WHERE message IS NOT NULL
