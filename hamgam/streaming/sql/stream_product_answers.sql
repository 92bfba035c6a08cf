-- uses: exchanges
SELECT record_key AS service_vid, call_type, response_id, if(returned_id IS NULL, 'FAILED', 'SYNCED') AS fetch_status,
       coalesce(returned_id, known_id) AS target_id
FROM exchanges
WHERE source_table = 'services' AND response_id IS NOT NULL
