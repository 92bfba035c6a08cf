-- uses: units, invoice_lines
SELECT idd, invoice_vid, title, product_type,
       coalesce(nullif(quantity, 0), 1) AS quantity,
       coalesce(unit_price, 0) AS unit_price,
       coalesce(nullif(line_index, 0), place) AS line_index,
       coalesce(discount < 1, true) AS discount_type,
       if(discount >= 1, trunc(discount)::HUGEINT::VARCHAR, '0') AS discount_amount,
       '0' AS discount_percent
FROM invoice_lines
WHERE invoice_vid IN (SELECT record_key FROM units WHERE source_table = 'invoice_headers')
