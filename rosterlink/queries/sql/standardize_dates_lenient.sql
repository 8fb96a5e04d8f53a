-- uses: date_texts
SELECT dob, lenient_day AS birth_date,
       CASE WHEN strict_day IS NOT NULL THEN 'strict'
            WHEN lenient_day IS NOT NULL THEN 'lenient'
            ELSE 'unreadable' END AS reading,
       count(*) AS row_count
FROM report_rows JOIN date_texts ON text = dob
GROUP BY dob, lenient_day, strict_day
