-- uses: exchanges, checked_products
SELECT service_vid, idd, call_type, verdict[1] AS outcome, verdict[2] AS reason,
       if(outcome = 'SYNCED', returned_id, known_id) AS target_id
FROM (
    SELECT p.service_vid, x.*,
           CASE WHEN refusal IS NOT NULL THEN refusal
                WHEN response_id IS NULL THEN ['WAITING', call_type]
                WHEN NOT ok THEN ['FAILED', 'api']
                WHEN returned_id IS NULL THEN ['FAILED', 'no id']
                ELSE ['SYNCED', NULL] END AS verdict
    FROM checked_products p JOIN exchanges x ON x.source_table = 'services' AND x.idd = p.idd
)
