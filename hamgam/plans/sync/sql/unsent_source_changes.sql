-- uses: outdated_records
SELECT * EXCLUDE (record_key) FROM outdated_records
