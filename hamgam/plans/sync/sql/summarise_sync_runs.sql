-- uses: all_outcomes
SELECT job_id, successful, failed, skipped, waiting, if(failed > 0, 'FAILURE', 'SUCCESS') AS run_status,
       if(units > 0,
          printf('Sync completed. Successful: %d, Failed: %d, Skipped/Retrying: %d.', successful, failed, skipped),
          printf('No new or changed %s to sync.', subject)) AS message
FROM (
    SELECT job_id, subject, count(outcome) AS units,
           count(*) FILTER (outcome = 'SYNCED') AS successful,
           count(*) FILTER (outcome = 'FAILED') AS failed,
           count(*) FILTER (outcome IN ('SKIPPED', 'RETRY')) AS skipped,
           count(*) FILTER (outcome = 'WAITING') AS waiting
    FROM (
        VALUES ('sync_contacts', 'membership records'), ('sync_products', 'services'),
               ('sync_store_invoices', 'store invoices'), ('sync_service_invoices', 'service invoices'),
               ('sync_receipts', 'receipts')
    ) jobs (job_id, subject)
    LEFT JOIN all_outcomes USING (job_id)
    GROUP BY job_id, subject
)
