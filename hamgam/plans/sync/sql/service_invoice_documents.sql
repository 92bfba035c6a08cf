-- uses: checked_service_invoices, stamps
SELECT invoice_vid, known_id AS invoice_id, title, stamp AS invoice_date,
       contact_id, organization_id, owner_id, warehouse_id, bank_account_id, product_id, unit_id, service_title,
       coalesce(nullif(quantity, 0), 1) AS quantity,
       coalesce(trunc(unit_price), 0)::DECIMAL(38, 0) AS unit_price,
       if(discount > 0, trunc(discount), 0)::DECIMAL(38, 0) AS discount,
       if(tax_percent > 0, trunc(tax_percent), 0)::DECIMAL(38, 0) AS tax_percent,
       coalesce(nullif(line_index, 0), 1) AS line_index,
       if(known_id IS NULL, 'items', 'EditedItems') AS line_list
FROM checked_service_invoices
LEFT JOIN stamps ON moment = issue_date
WHERE refusal IS NULL
