-- uses: checked_store_invoices, stamps
SELECT invoice_vid, known_id AS invoice_id, title, stamp AS invoice_date,
       contact_id, organization_id, owner_id, warehouse_id, bank_account_id,
       (SELECT list({'product_id': product_id,
                     'unit_id': unit_id,
                     'quantity': coalesce(nullif(quantity, 0), 1),
                     'unit_price': coalesce(unit_price, 0),
                     'discount': if(discount > 0, trunc(discount), 0)::DECIMAL(38, 0),
                     'line_index': coalesce(nullif(line_index, 0), place)} ORDER BY l.idd)
        FROM invoice_lines l WHERE l.invoice_vid = h.invoice_vid) AS line_items
FROM checked_store_invoices h
LEFT JOIN stamps ON moment = issue_date
WHERE refusal IS NULL
