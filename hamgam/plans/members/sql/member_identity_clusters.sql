-- uses: activity
WITH RECURSIVE people AS (
    SELECT person_vid, max(last_activity) AS last_activity, max(idd) AS idd
    FROM memberships LEFT JOIN activity ON person_ref = member_vid
    WHERE person_vid IS NOT NULL
    GROUP BY person_vid
), holders AS (
    SELECT *
    FROM (SELECT person_vid, 'mobile' AS kind, mobile AS held FROM memberships
          UNION SELECT person_vid, 'code', national_code FROM memberships)
    WHERE person_vid IS NOT NULL AND held <> ''
    QUALIFY count(*) OVER (PARTITION BY kind, held) <= 20
), links AS (
    SELECT a.person_vid AS one, b.person_vid AS other FROM holders a JOIN holders b USING (kind, held)
), reached (person_vid, other) AS (
    SELECT person_vid, person_vid FROM people
    UNION
    SELECT r.person_vid, l.other FROM reached r JOIN links l ON l.one = r.other
)
SELECT person_vid, cluster_id, cluster_size,
       row_number() OVER (PARTITION BY cluster_id ORDER BY last_activity DESC NULLS LAST, idd DESC) = 1 AS is_survivor
FROM people
JOIN (SELECT person_vid, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY person_vid)
    USING (person_vid)
