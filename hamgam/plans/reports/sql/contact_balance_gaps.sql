-- uses: money_rows
WITH newest AS (
    SELECT *, source_table = 'receipts' AS is_receipt, fetch_status IS NOT DISTINCT FROM 'SYNCED' AS is_synced
    FROM money_rows WHERE record_key IS NOT NULL
    QUALIFY idd = max(idd) OVER (PARTITION BY source_table, record_key)
)
SELECT contact_id,
       try_cast(sum(if(NOT is_receipt AND is_synced, worth, 0)) AS DECIMAL(38, 0)) AS invoiced_synced,
       try_cast(sum(if(NOT is_receipt AND NOT is_synced, worth, 0)) AS DECIMAL(38, 0)) AS invoiced_missing,
       try_cast(sum(if(is_receipt AND is_synced, worth, 0)) AS DECIMAL(38, 0)) AS received_synced,
       try_cast(sum(if(is_receipt AND NOT is_synced, worth, 0)) AS DECIMAL(38, 0)) AS received_missing
FROM newest
WHERE is_delete IS NOT TRUE AND contact_id IS NOT NULL
GROUP BY contact_id
