-- uses: contact_outcomes
SELECT person_vid, member_vid, idd, call_type, verdict[1] AS outcome, verdict[2] AS reason, target_id
FROM contact_outcomes
