-- uses: activity
WITH members AS (
    SELECT m.*, a.last_activity FROM memberships m LEFT JOIN activity a ON a.person_ref = m.member_vid
), phone_losers AS (
    SELECT member_vid FROM members WHERE fetch_status IS NULL AND mobile <> ''
    QUALIFY row_number() OVER (PARTITION BY mobile ORDER BY last_activity DESC NULLS LAST, idd DESC) > 1
), after_phones AS (
    SELECT *, CASE WHEN member_vid IN (FROM phone_losers) THEN 'phone number' END AS mark FROM members
), code_losers AS (
    SELECT member_vid FROM after_phones WHERE fetch_status IS NULL AND mark IS NULL AND national_code <> ''
    QUALIFY row_number() OVER (PARTITION BY national_code ORDER BY last_activity DESC NULLS LAST, idd DESC) > 1
), after_codes AS (
    SELECT *, CASE WHEN member_vid IN (FROM code_losers) THEN 'national code' ELSE mark END AS duplicate_by
    FROM after_phones
)
SELECT idd, member_vid,
       if(duplicate_by IS NULL, fetch_status, 'SKIPPED') AS fetch_status,
       if(duplicate_by IS NULL, fetch_message, printf(
           'Skipped: Marked as a duplicate. A different record with the same %s has more recent invoice activity.',
           duplicate_by)) AS fetch_message,
       duplicate_by
FROM after_codes
