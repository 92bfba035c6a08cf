WITH cells AS (
    SELECT person_vid, idd,
           unnest(['first_name', 'last_name', 'national_code', 'address', 'landline', 'mobile',
                   'gender', 'birthday', 'job_post', 'debtor_amount', 'wallet']) AS field_name,
           unnest([first_name, last_name, national_code, address, landline, mobile,
                   gender::VARCHAR, birthday, job_post, debtor_amount::VARCHAR, wallet::VARCHAR]) AS new_value
    FROM memberships
    WHERE person_vid IS NOT NULL
)
SELECT person_vid, idd, lag(idd) OVER history AS previous_idd, field_name,
       lag(new_value) OVER history AS old_value, new_value, field_name NOT IN ('mobile', 'landline') AS is_sent
FROM cells
WINDOW history AS (PARTITION BY person_vid, field_name ORDER BY idd)
QUALIFY previous_idd IS NOT NULL AND old_value IS DISTINCT FROM new_value
