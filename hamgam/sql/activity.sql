SELECT person_ref, max(issue_date) AS last_activity,
       count(*) FILTER (in_store) AS store_rows, count(*) FILTER (NOT in_store) AS service_rows
FROM (
    SELECT person_ref, issue_date::TIMESTAMP AS issue_date, true AS in_store FROM invoice_headers
    UNION ALL
    SELECT person_ref, issue_date, false FROM service_invoices
)
WHERE person_ref IS NOT NULL
GROUP BY person_ref
