-- uses: typed_days
SELECT idd, b.iso_text AS birth_date, j.iso_text AS joined_date
FROM memberships
LEFT JOIN typed_days b ON b.typed = birthday
LEFT JOIN typed_days j ON j.typed = membership_date
