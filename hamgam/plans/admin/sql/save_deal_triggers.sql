WITH requests AS (
    SELECT request_id, if(json_valid(body), body, NULL) AS doc FROM operator_requests WHERE request_type = 'save_triggers'
), entries AS (
    SELECT *, CASE WHEN json_type(entry, '$.id') LIKE '%BIGINT' THEN try_cast(entry ->> '$.id' AS BIGINT) END AS id
    FROM (SELECT request_id, unnest(json_extract(doc, '$.products[*]')) AS entry FROM requests)
), invalid AS (
    SELECT request_id FROM entries GROUP BY request_id
    HAVING count(DISTINCT id) < count(*) OR count(entry ->> '$.title') < count(*)
), chosen AS (
    SELECT max(request_id) AS request_id
    FROM requests ANTI JOIN invalid USING (request_id)
    WHERE json_type(doc, '$.products') = 'ARRAY'
), funnels AS (
    SELECT id, name,
           CASE WHEN regexp_full_match(raw ->> '$', '[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*') AND raw::VARCHAR <> '0'
                THEN try_cast(regexp_extract(raw ->> '$', '[+-]?[0-9]+') AS BIGINT) END AS number
    FROM (SELECT id, unnest(['funnel', 'level']) AS name,
                 unnest([json_extract(entry, '$.funnel_id'), json_extract(entry, '$.funnel_level_id')]) AS raw
          FROM entries JOIN chosen USING (request_id))
)
SELECT id AS product_id, entry ->> '$.title' AS product_title, entry ->> '$.category.title' AS product_category,
       (SELECT number FROM funnels f WHERE f.id = e.id AND name = 'funnel') AS funnel_id,
       (SELECT number FROM funnels f WHERE f.id = e.id AND name = 'level') AS funnel_level_id
FROM entries e JOIN chosen USING (request_id)
UNION ALL
SELECT product_id, product_title, product_category, funnel_id, funnel_level_id
FROM deal_triggers
WHERE (SELECT request_id FROM chosen) IS NULL
