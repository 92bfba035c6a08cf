-- uses: discovered
WITH entries AS (
    SELECT map_type, source_id, source_name, target_value FROM id_mappings
    WHERE map_type IN ('Organization', 'CreatorUser', 'ProductUnit', 'RecognitionMethods', 'ReceiptAccount')
    UNION ALL
    SELECT map_type, source_id, source_id, '' FROM discovered ANTI JOIN id_mappings USING (map_type, source_id)
)
SELECT *,
       row_number() OVER (list ORDER BY lower(if(source_name <> '', source_name, source_id)), source_id) AS list_number,
       (list_number + 19) // 20 AS page, count(*) OVER list AS total, (total + 19) // 20 AS pages
FROM entries
WINDOW list AS (PARTITION BY map_type)
