-- uses: activity
WITH members AS (
    SELECT m.*, a.last_activity FROM memberships m LEFT JOIN activity a ON a.person_ref = m.member_vid
    WHERE fetch_status IS NULL
), phone_losers AS (
    SELECT *, 'phone number' AS duplicate_by, mobile AS shared_value,
           first_value(idd) OVER (PARTITION BY mobile ORDER BY last_activity DESC NULLS LAST, idd DESC) AS best
    FROM members
    WHERE mobile <> ''
    QUALIFY idd <> best AND member_vid IS NOT NULL
), code_losers AS (
    SELECT *, 'national code', national_code,
           first_value(idd) OVER (PARTITION BY national_code ORDER BY last_activity DESC NULLS LAST, idd DESC) AS best
    FROM members ANTI JOIN phone_losers USING (member_vid)
    WHERE national_code <> ''
    QUALIFY idd <> best AND member_vid IS NOT NULL
)
SELECT m.idd, m.member_vid, m.fetch_status, l.idd AS losing_idd, l.last_activity, duplicate_by, shared_value,
       w.idd AS winner_idd, w.member_vid AS winner_member_vid, w.last_activity AS winner_last_activity,
       coalesce(m.person_vid = w.person_vid, false) AS is_same_person
FROM (FROM phone_losers UNION ALL FROM code_losers) l
JOIN members w ON w.idd = l.best
JOIN memberships m ON m.member_vid = l.member_vid
QUALIFY row_number() OVER (PARTITION BY m.idd ORDER BY l.idd = m.idd DESC, l.idd DESC) = 1
