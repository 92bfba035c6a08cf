-- uses: contact_outcomes, product_outcomes, invoice_outcomes, receipt_outcomes
SELECT 'sync_contacts' AS job_id, call_type, verdict[1] AS outcome, verdict[2] AS reason FROM contact_outcomes
UNION ALL
SELECT 'sync_products', call_type, outcome, reason FROM product_outcomes
UNION ALL
SELECT if(source_table = 'invoice_headers', 'sync_store_invoices', 'sync_service_invoices'),
       call_type, verdict[1], verdict[2]
FROM invoice_outcomes
UNION ALL
SELECT 'sync_receipts', 'create', outcome, reason FROM receipt_outcomes
