SELECT coalesce(organization_vid, 'unknown') AS organization, coalesce(fetch_status, 'PENDING') AS sync_status,
       count(*) AS invoices
FROM (SELECT * FROM invoice_headers WHERE invoice_vid IS NOT NULL QUALIFY idd = max(idd) OVER (PARTITION BY invoice_vid))
GROUP BY ALL
