-- uses: units, routed_receipts, crm_ids
SELECT r.*, c.id AS contact_id,
       CASE WHEN c.id IS NULL THEN ['FAILED', 'contact']
            WHEN route = 'none' THEN ['SKIPPED', 'account']
            WHEN amount IS NULL THEN ['RETRY', 'amount']
            WHEN account_id IS NULL THEN ['FAILED', 'value'] END AS refusal
FROM units u
JOIN routed_receipts r ON u.source_table = 'receipts' AND r.idd = u.idd
LEFT JOIN crm_ids c ON c.key_column = 'person_vid' AND c.key_value = r.person_ref
