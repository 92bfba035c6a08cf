-- uses: activity
SELECT person_ref, last_activity, store_rows, service_rows FROM activity
