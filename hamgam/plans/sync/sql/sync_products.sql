-- uses: product_outcomes
SELECT service_vid, idd, call_type, outcome, reason, target_id
FROM product_outcomes
