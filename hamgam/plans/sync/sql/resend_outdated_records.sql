-- uses: outdated_records
SELECT source_table, group_key, idd, target_id,
       source_table <> 'receipts' AND coalesce(target_id, 0) NOT IN (0, 1) AND record_key IS NOT NULL AS reopened
FROM outdated_records
