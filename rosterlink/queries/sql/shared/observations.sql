-- The report rows that state a number for a name on a readable day.
-- uses: name_forms, date_texts
SELECT r.*, match_key, ran.lenient_day AS run_day, try_cast(valeur AS DOUBLE) AS market_value,
       concat(match_key, '|', born.lenient_day) AS player_key
FROM report_rows r
JOIN name_forms ON name = nom
JOIN date_texts ran ON ran.text = run_date
LEFT JOIN date_texts born ON born.text = dob
WHERE len(words) > 0 AND ran.lenient_day IS NOT NULL AND regexp_full_match(valeur, '-?\d+(\.\d+)?')
