-- uses: discovered
SELECT map_type, source_id, occurrences FROM discovered
