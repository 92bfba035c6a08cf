SELECT *, CASE WHEN json_type(doc, '$.id') LIKE '%BIGINT' THEN nullif(try_cast(doc ->> '$.id' AS BIGINT), 0) END
              AS returned_id
FROM (SELECT *, CASE WHEN status_code < 300 AND json_valid(body) THEN body END AS doc FROM lookup_responses)
