-- uses: units
SELECT group_key AS person_vid, idd, record_key AS member_vid, known_id,
       if(known_id IS NULL, 'CREATE', 'UPDATE') AS sync_action
FROM units
WHERE source_table = 'memberships'
