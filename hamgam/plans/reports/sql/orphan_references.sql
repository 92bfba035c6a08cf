WITH members AS (SELECT member_vid FROM memberships), persons AS (SELECT person_vid FROM memberships),
pointers (source_table, column_name, pointer, is_known, is_other_key) AS (
    SELECT 'invoice_headers', 'person_ref', person_ref, person_ref IN (FROM members), person_ref IN (FROM persons)
    FROM invoice_headers
    UNION ALL
    SELECT 'service_invoices', 'person_ref', person_ref, person_ref IN (FROM members), person_ref IN (FROM persons)
    FROM service_invoices
    UNION ALL
    SELECT 'receipts', 'person_ref', person_ref, person_ref IN (FROM persons), person_ref IN (FROM members)
    FROM receipts
    UNION ALL
    SELECT 'invoice_items', 'product_vid', product_vid, product_vid IN (SELECT service_vid FROM services), false
    FROM invoice_items
    UNION ALL
    SELECT 'service_invoices', 'product_vid', product_vid, product_vid IN (SELECT service_vid FROM services), false
    FROM service_invoices
    UNION ALL
    SELECT 'invoice_items', 'invoice_vid', invoice_vid, invoice_vid IN (SELECT invoice_vid FROM invoice_headers), false
    FROM invoice_items
), audited (source_table, column_name) AS (
    VALUES ('invoice_headers', 'person_ref'), ('service_invoices', 'person_ref'), ('receipts', 'person_ref'),
           ('invoice_items', 'product_vid'), ('service_invoices', 'product_vid'), ('invoice_items', 'invoice_vid')
)
SELECT source_table, column_name, count(p.source_table) AS row_count,
       count(p.source_table) - count(pointer) AS null_rows,
       count(pointer) FILTER (is_known IS NOT TRUE) AS orphan_rows,
       count(DISTINCT pointer) FILTER (is_known IS NOT TRUE) AS orphan_values,
       count(pointer) FILTER (is_known IS NOT TRUE AND is_other_key) AS other_key_rows
FROM audited LEFT JOIN pointers p USING (source_table, column_name)
GROUP BY source_table, column_name
