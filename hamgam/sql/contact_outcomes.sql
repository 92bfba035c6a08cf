-- uses: exchanges, checked_contacts
SELECT c.person_vid, c.member_vid, c.idd, x.call_type,
       CASE WHEN refusal IS NOT NULL THEN refusal
            WHEN x.response_id IS NULL THEN ['WAITING', x.call_type]
            WHEN NOT x.ok THEN ['FAILED', 'api']
            WHEN x.call_type = 'create' AND x.returned_id IS NULL THEN ['FAILED', 'no id']
            WHEN x.call_type = 'edit' AND NOT f.ok THEN ['FAILED', 'custom_fields']
            ELSE ['SYNCED', NULL] END AS verdict,
       if(verdict[1] = 'SYNCED' AND x.call_type = 'create', x.returned_id, x.known_id) AS target_id
FROM checked_contacts c
JOIN exchanges x ON x.source_table = 'memberships' AND x.idd = c.idd
LEFT JOIN answers f ON f.source_table = 'memberships' AND f.record_key = c.member_vid AND f.call_type = 'custom_fields'
