SELECT unnest(['memberships', 'services', 'invoice_headers', 'service_invoices', 'receipts']) AS source_table
