-- uses: units
SELECT source_table, group_key, idd, record_key, known_id, if(known_id IS NULL, 'CREATE', 'UPDATE') AS sync_action, versions
FROM units
