-- uses: invoice_outcomes
SELECT invoice_vid, idd, call_type, verdict[1] AS outcome, verdict[2] AS reason, target_id
FROM invoice_outcomes
WHERE source_table = 'service_invoices'
