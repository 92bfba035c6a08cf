-- uses: units, money_rows, stamps
SELECT source_table, coalesce(s.jalali_month, 'unknown') AS jalali_month, count(*) AS units,
       count(known_id) AS with_known_id, try_cast(sum(worth) AS DECIMAL(38, 0)) AS gross_amount
FROM units
JOIN money_rows USING (source_table, idd)
LEFT JOIN stamps s ON moment = business_day
GROUP BY source_table, s.jalali_month
