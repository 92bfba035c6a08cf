-- uses: mapping_gaps
SELECT map_type, source_id, count(*) AS blocked_units, count(*) FILTER (gaps_of_unit = 1) AS released_units,
       row_number() OVER (ORDER BY count(*) DESC, map_type, source_id) AS impact_rank
FROM (SELECT *, count(*) OVER (PARTITION BY source_table, group_key) AS gaps_of_unit FROM mapping_gaps)
WHERE source_id IS NOT NULL
GROUP BY map_type, source_id
