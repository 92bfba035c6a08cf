-- uses: lookups
WITH category_list AS (
    SELECT json_extract(doc, '$[*]') AS entries FROM lookups
    WHERE lookup_type = 'categories' AND json_type(doc) = 'ARRAY' ORDER BY lookup_id DESC LIMIT 1
), stated AS (
    SELECT 'ProductCategory' AS map_type, entry ->> '$.title' AS source_id, entry -> '$.id' AS id, place
    FROM (SELECT unnest(entries) AS entry, unnest(range(len(entries))) AS place FROM category_list)
    WHERE json_type(entry, '$.title') = 'VARCHAR' AND source_id <> ''
    UNION ALL
    SELECT 'BankAccount', organization_id::VARCHAR, doc -> '$.defaultBankAccountID', lookup_id FROM lookups
    WHERE lookup_type = 'bank_account' AND organization_id IS NOT NULL AND json_type(doc) = 'OBJECT'
), listed AS (
    SELECT map_type, source_id, place,
           CASE WHEN json_type(id) LIKE '%BIGINT' THEN nullif(try_cast(id AS BIGINT), 0)::VARCHAR END AS listed_value
    FROM stated QUALIFY row_number() OVER (PARTITION BY map_type, source_id ORDER BY place DESC) = 1
), merged AS (
    SELECT map_type, source_id, target_value AS old_value,
           CASE WHEN place IS NOT NULL OR map_type = 'ProductCategory' AND EXISTS (FROM category_list) THEN listed_value
                ELSE target_value END AS new_value
    FROM id_mappings FULL JOIN listed USING (map_type, source_id)
)
SELECT map_type, source_id, new_value AS target_value,
       CASE WHEN old_value IS NULL THEN 'inserted' WHEN new_value IS NULL THEN 'deleted'
            WHEN old_value <> new_value THEN 'updated' ELSE 'kept' END AS change_type
FROM merged
WHERE coalesce(old_value, new_value) IS NOT NULL
