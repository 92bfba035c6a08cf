-- uses: units
WITH entries (source_table, idd, adjustment_type, title, figure) AS (
    SELECT 'service_invoices', idd, 3, 'مالیات', tax_percent FROM service_invoices
    UNION ALL SELECT 'invoice_headers', idd, 3, 'مالیات', tax_percent FROM invoice_headers
    UNION ALL SELECT 'invoice_headers', idd, 1, 'اضافات', addition_deduction FROM invoice_headers
    UNION ALL SELECT 'invoice_headers', idd, 2, 'کسورات', -addition_deduction FROM invoice_headers
)
SELECT source_table, record_key AS invoice_vid,
       (row_number() OVER (PARTITION BY source_table, idd ORDER BY adjustment_type DESC))::INTEGER AS entry_number,
       adjustment_type, title, adjustment_type = 3 AS is_percent, trunc(e.figure)::DECIMAL(38, 0) AS figure
FROM units JOIN entries e USING (source_table, idd)
WHERE e.figure >= 1
