-- uses: stamps
SELECT source_table, idd, stamp AS jalali_stamp
FROM (
    SELECT 'invoice_headers' AS source_table, idd, issue_date::TIMESTAMP AS moment FROM invoice_headers
    UNION ALL SELECT 'service_invoices', idd, issue_date FROM service_invoices
    UNION ALL SELECT 'receipts', idd, receipt_date FROM receipts
)
LEFT JOIN stamps USING (moment)
