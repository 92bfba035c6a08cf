-- uses: receipt_outcomes
SELECT receipt_vid, idd, outcome, reason, target_id
FROM receipt_outcomes
