-- uses: mappings
SELECT CASE WHEN bool_or(name = 'SystemSettings.InvoicePersonLookupKey' AND target_value = 'person_vid')
            THEN 'person_vid' ELSE 'member_vid' END AS buyer_key,
       coalesce(bool_or(name = 'SystemSettings.DealCreationEnabled' AND target_value = '1'), false) AS deals_enabled,
       max(target_value) FILTER (name = 'Defaults.DefaultCityID') AS city_text,
       max(id) FILTER (name = 'Defaults.DefaultCityID') AS city_id,
       max(target_value) FILTER (name = 'Defaults.HostWarehouseID') AS warehouse_text,
       max(id) FILTER (name = 'Defaults.HostWarehouseID') AS warehouse_id,
       max(target_value) FILTER (name = 'Defaults.DefaultReceiptAccountID') AS default_account_text,
       max(id) FILTER (name = 'Defaults.DefaultReceiptAccountID') AS default_account_id
FROM (SELECT *, map_type || '.' || source_id AS name FROM mappings)
