SELECT amount,
       CASE WHEN amount = 0 THEN 'صفر'
            ELSE if(amount < 0, 'منفی ', '') || string_agg(words || scale, ' و ' ORDER BY size DESC) FILTER (n > 0)
       END AS amount_words
FROM (
    SELECT *, abs(amount) // size % 1000 AS n,
           concat_ws(' و ',
               string_split('صد دویست سیصد چهارصد پانصد ششصد هفتصد هشتصد نهصد', ' ')[n // 100],
               string_split('بیست سی چهل پنجاه شصت هفتاد هشتاد نود', ' ')[greatest(n % 100 // 10 - 1, 0)],
               string_split('یک دو سه چهار پنج شش هفت هشت نه ده یازده دوازده سیزده چهارده پانزده شانزده هفده هجده نوزده', ' ')
                   [if(n % 100 < 20, n % 100, n % 10)]) AS words
    FROM (
        SELECT amount,
               unnest([1, 1000, 1000000, 1000000000, 1000000000000]) AS size,
               unnest(['', ' هزار', ' میلیون', ' میلیارد', ' تریلیون']) AS scale
        FROM (SELECT DISTINCT amount FROM receipts WHERE amount BETWEEN -999999999999999 AND 999999999999999)
    )
)
GROUP BY amount
