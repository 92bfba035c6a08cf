-- uses: exchanges, checked_receipts
SELECT receipt_vid, idd, verdict[1] AS outcome, verdict[2] AS reason,
       if(outcome = 'SYNCED', income_id, known_id) AS target_id
FROM (
    SELECT r.receipt_vid, x.*,
           CASE WHEN json_type(doc, '$.addedIncomes[0].id') LIKE '%BIGINT'
                THEN nullif(try_cast(doc ->> '$.addedIncomes[0].id' AS BIGINT), 0) END AS income_id,
           CASE WHEN refusal IS NOT NULL THEN refusal
                WHEN response_id IS NULL THEN ['WAITING', 'create']
                WHEN NOT ok THEN ['FAILED', 'api']
                WHEN json_type(doc, '$.error') = 'VARCHAR' AND (doc ->> '$.error') <> '' THEN ['FAILED', 'business']
                WHEN income_id IS NULL THEN ['FAILED', 'no id']
                ELSE ['SYNCED', NULL] END AS verdict
    FROM checked_receipts r JOIN exchanges x ON x.source_table = 'receipts' AND x.idd = r.idd
)
