SELECT 'member_vid' AS key_column, member_vid AS key_value, idd, target_id, fetch_status FROM memberships
UNION ALL
SELECT 'person_vid', person_vid, idd, target_id, fetch_status FROM memberships
UNION ALL
SELECT 'service_vid', service_vid, idd, target_id, fetch_status FROM services
