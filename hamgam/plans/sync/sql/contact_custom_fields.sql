-- uses: checked_contacts
WITH fields (idd, place, field_key, long_value, string_value, date_value) AS (
    SELECT idd, 1, 'MembershipCode', membership_code, NULL::VARCHAR, NULL::VARCHAR FROM memberships
    UNION ALL SELECT idd, 2, 'FinancialAccountCode', account_code, NULL, NULL FROM memberships
    UNION ALL SELECT idd, 3, 'DebtorAmount', debtor_amount, NULL, NULL FROM memberships
    UNION ALL SELECT idd, 4, 'wallet', wallet, NULL, NULL FROM memberships
    UNION ALL SELECT idd, 5, 'VSdescription', NULL, description, NULL FROM memberships
    UNION ALL SELECT idd, 6, 'jobpost', NULL, job_post, NULL FROM memberships
    UNION ALL SELECT idd, 7, 'registerationDate', NULL, NULL, iso_text
              FROM memberships JOIN typed_days ON typed = membership_date
)
SELECT person_vid, field_key, (row_number() OVER (PARTITION BY person_vid ORDER BY place))::INTEGER AS field_number,
       CASE WHEN place <= 4 THEN 'LongCustomField' WHEN place <= 6 THEN 'StringCustomField'
            ELSE 'DateTimeCustomField' END AS field_type,
       long_value, string_value, date_value, known_id AS contact_id
FROM checked_contacts JOIN fields USING (idd)
WHERE long_value IS NOT NULL OR string_value <> '' OR date_value IS NOT NULL
