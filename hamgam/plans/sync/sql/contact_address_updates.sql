-- uses: checked_contacts, answers
SELECT person_vid, known_id AS contact_id,
       CASE WHEN json_type(doc, '$.addresses[0].id') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.addresses[0].id' AS BIGINT) END AS address_id,
       city_id, address
FROM checked_contacts
JOIN answers ON source_table = 'memberships' AND call_type = 'edit' AND record_key = member_vid
WHERE known_id IS NOT NULL AND address <> '' AND ok AND city_id IS NOT NULL
