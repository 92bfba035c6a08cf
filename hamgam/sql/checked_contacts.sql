-- uses: units, mappings, settings, typed_days
SELECT m.*, u.known_id, g.id AS gender_id, r.id AS acquaintance_id, city_id, b.iso_text AS birth_date,
       known_id IS NULL OR coalesce(address <> '', false) AS needs_city,
       CASE WHEN g.target_value IS NULL THEN ['SKIPPED', 'Gender']
            WHEN needs_city AND city_text IS NULL THEN ['SKIPPED', 'DefaultCityID']
            WHEN g.id IS NULL OR (needs_city AND city_id IS NULL) OR (r.target_value <> '' AND r.id IS NULL)
            THEN ['FAILED', 'value'] END AS refusal
FROM units u
JOIN memberships m ON u.source_table = 'memberships' AND m.idd = u.idd
JOIN settings ON true
LEFT JOIN mappings g ON g.map_type = 'Gender' AND g.source_id = m.gender::VARCHAR
LEFT JOIN mappings r ON r.map_type = 'RecognitionMethods' AND r.source_id = nullif(m.recognition_method, '')
LEFT JOIN typed_days b ON b.typed = m.birthday
