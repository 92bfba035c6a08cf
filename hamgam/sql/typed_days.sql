-- uses: jalali_months
SELECT typed, first_day + (d - 1) AS calendar_day, calendar_day::VARCHAR || 'T00:00:00' AS iso_text
FROM (
    SELECT typed,
           translate(typed, '۰۱۲۳۴۵۶۷۸۹٠١٢٣٤٥٦٧٨٩', '01234567890123456789') AS plain,
           regexp_extract_all(plain, '[0-9]+') AS parts,
           try_cast(parts[1] AS INTEGER) AS y, try_cast(parts[2] AS INTEGER) AS m, try_cast(parts[3] AS INTEGER) AS d
    FROM (SELECT birthday AS typed FROM memberships UNION SELECT membership_date FROM memberships)
)
JOIN jalali_months USING (y, m)
WHERE regexp_replace(plain, '[ \t\r\n]*[0-9]+[ \t\r\n]*', '9', 'g') IN ('9/9/9', '9-9-9')
  AND y <= 9377 AND d BETWEEN 1 AND days
