-- uses: checked_receipts, stamps, spelled_amounts
SELECT receipt_vid, contact_id, account_id, title, amount, amount_words, stamp AS payment_date,
       'Title: ' || coalesce(title, 'None')
           || ' | Payment Method: ' || if(pay_method <> '', pay_method, 'N/A')
           || if(bank_name <> '', ' | Bank: ' || bank_name, '')
           || if(cheque_number <> '', ' | Cheque No: ' || cheque_number, '')
           || coalesce(' | Cheque Date: ' || cheque_date, '') AS payment_text
FROM checked_receipts
LEFT JOIN spelled_amounts USING (amount)
LEFT JOIN stamps ON moment = receipt_date
WHERE refusal IS NULL
