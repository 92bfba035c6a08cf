-- uses: checked_contacts
SELECT person_vid, first_name, last_name, national_code, gender_id, acquaintance_id,
       if(mobile <> '', [mobile], []) AS mobiles,
       if(landline <> '', [landline], []) AS phones,
       if(address <> '', [{'city_id': city_id, 'address': address}], []) AS addresses,
       birth_date
FROM checked_contacts
WHERE known_id IS NULL AND refusal IS NULL
