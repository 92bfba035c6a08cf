SELECT *
FROM (VALUES
    ('SystemSettings', 'InvoicePersonLookupKey', 'member_vid'),
    ('SystemSettings', 'DealCreationEnabled', '0'),
    ('Defaults', 'HostWarehouseID', '2082'),
    ('Defaults', 'DefaultCityID', '82'),
    ('Defaults', 'DefaultReceiptAccountID', '1'),
    ('MinimumIddFilter', 'memberships', ''),
    ('MinimumIddFilter', 'services', ''),
    ('MinimumIddFilter', 'invoice_headers', ''),
    ('MinimumIddFilter', 'service_invoices', ''),
    ('MinimumIddFilter', 'receipts', ''),
    ('Gender', '0', '1'),
    ('Gender', '1', '2'),
    ('ProductType', '1', '1'),
    ('ProductType', '2', '3')
) AS entries (map_type, source_id, default_value)
