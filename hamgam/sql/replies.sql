SELECT *,
       CASE WHEN ok AND json_type(doc, '$.id') LIKE '%BIGINT'
            THEN nullif(try_cast(doc ->> '$.id' AS BIGINT), 0) END AS returned_id,
       CASE WHEN ok AND regexp_full_match(body, '[ \t\r\n]*\+?[0-9]+[ \t\r\n]*')
            THEN nullif(try_cast(regexp_extract(body, '[0-9]+') AS BIGINT), 0) END AS deal_id
FROM (
    SELECT DISTINCT *, coalesce(status_code < 300, false) AS ok,
           CASE WHEN json_valid(body) AND regexp_matches(body, '^[ \t\r\n]*\{') THEN body END AS doc
    FROM api_responses
)
