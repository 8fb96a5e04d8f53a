-- uses: match_names_to_catalog, date_texts
SELECT candidate_id, c.player_name, ends.lenient_day AS ends_on,
       (ends_on - DATE '2025-01-08')::INTEGER AS days_left,
       (2025 - year(born.lenient_day) - (strftime(born.lenient_day, '%m%d') > '0108')::INTEGER)
           ::INTEGER AS age,
       market_value, roster_count
FROM (
    SELECT candidate_id, count(DISTINCT source_file) AS roster_count
    FROM rosters JOIN match_names_to_catalog USING (nom)
    GROUP BY candidate_id
)
JOIN catalog_entries c USING (candidate_id)
JOIN date_texts ends ON ends.text = contract_end
LEFT JOIN date_texts born ON born.text = birth_date
WHERE market_value <> -1 AND ends.lenient_day BETWEEN DATE '2025-01-08' AND DATE '2025-07-08'
