-- uses: name_forms, date_texts
WITH dates AS (
    SELECT match_key, lenient_day AS birth_date, count(*) AS row_count,
           first(lenient_day) OVER (PARTITION BY match_key ORDER BY count(*) DESC, lenient_day)
               AS usual
    FROM report_rows JOIN name_forms ON name = nom JOIN date_texts ON text = dob
    WHERE len(words) > 0 AND lenient_day IS NOT NULL
    GROUP BY match_key, lenient_day
)
SELECT match_key, birth_date, row_count, birth_date = usual AS is_majority,
       birth_date <> usual AND strftime(birth_date, '%Y%d%m') = strftime(usual, '%Y%m%d')
           AS looks_swapped
FROM dates
QUALIFY count(*) OVER (PARTITION BY match_key) > 1
