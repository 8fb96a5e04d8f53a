-- uses: name_forms
SELECT nom, match_key, too_short, count(*) AS roster_rows
FROM rosters JOIN name_forms ON name = nom
GROUP BY nom, match_key, too_short
