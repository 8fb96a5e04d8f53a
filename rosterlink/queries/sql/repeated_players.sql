-- uses: name_forms, match_names_to_catalog
SELECT source_file, candidate_id, min(coalesce(player_name, nom)) AS player_name,
       count(*) AS roster_rows, count(DISTINCT nom) AS spellings,
       min(row_index) AS first_row, max(row_index) AS last_row
FROM rosters
JOIN name_forms ON name = nom
LEFT JOIN match_names_to_catalog USING (nom)
WHERE reversed_tokens <> ''
GROUP BY source_file, candidate_id,
         CASE WHEN candidate_id IS NOT NULL THEN []
              WHEN len(words) > 0 THEN list_sort(words) ELSE [nom] END
HAVING count(*) > 1
