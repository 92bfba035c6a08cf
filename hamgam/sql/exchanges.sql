-- uses: units, answers
SELECT u.*, a.response_id, a.ok, a.returned_id, a.doc, c.ok AS is_confirmed
FROM (
    SELECT u.*,
           CASE WHEN known_id IS NULL OR u.source_table = 'receipts' THEN 'create'
                WHEN u.source_table <> 'memberships' AND e.status_code = 404 THEN 'create'
                ELSE 'edit' END AS call_type
    FROM units u
    LEFT JOIN answers e ON e.source_table = u.source_table AND e.record_key = u.record_key AND e.call_type = 'edit'
) u
LEFT JOIN answers a ON a.source_table = u.source_table AND a.record_key = u.record_key AND a.call_type = u.call_type
LEFT JOIN answers c ON c.source_table = u.source_table AND c.record_key = u.record_key AND c.call_type = 'confirm'
