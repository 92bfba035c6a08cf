-- uses: checked_contacts, lookups
SELECT person_vid, idd, if(known_id IS NULL, 'create', 'edit') AS call_type, known_id AS contact_id,
       (SELECT arg_max_null(returned_id, lookup_id) FROM lookups WHERE lookup_type = 'current_user') AS owner_id
FROM checked_contacts
WHERE refusal IS NULL AND owner_id IS NOT NULL
