SELECT y, m, days,
       DATE '2025-03-21' + (days_before - max(days_before) FILTER (y = 1404 AND m = 1) OVER ())::INTEGER AS first_day
FROM (
    SELECT *, sum(days) OVER (ORDER BY y, m) - days AS days_before
    FROM (
        SELECT y, m,
               CASE WHEN m <= 6 THEN 31 WHEN m <= 11 OR y % 33 IN (1, 5, 9, 13, 17, 22, 26, 30) THEN 30 ELSE 29 END AS days
        FROM (SELECT range AS y, unnest(range(1, 13)) AS m FROM range(1, 9379))
    )
)
