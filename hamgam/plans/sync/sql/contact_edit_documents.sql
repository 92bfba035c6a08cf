-- uses: checked_contacts
SELECT person_vid, known_id AS contact_id, first_name, last_name, national_code, gender_id, acquaintance_id,
       birth_date, 1 AS label_priority
FROM checked_contacts c
WHERE known_id IS NOT NULL AND gender_id IS NOT NULL
  AND NOT EXISTS (FROM mappings r
                  WHERE r.map_type = 'RecognitionMethods' AND r.source_id = nullif(c.recognition_method, '')
                    AND r.target_value <> '' AND r.id IS NULL)
