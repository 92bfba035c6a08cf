-- uses: spelled_amounts
SELECT idd, amount, amount_words FROM receipts LEFT JOIN spelled_amounts USING (amount)
