-- uses: name_forms, match_names_to_catalog, match_with_club
SELECT source_file, row_index, nom, r.club AS roster_club, w.candidate_id, w.player_name,
       e.club AS catalog_club, w.score, a.candidate_id AS alternative_id,
       if(a.candidate_id IS NULL, 'possible_transfer', 'wrong_match') AS likely_cause
FROM rosters r
JOIN match_names_to_catalog w USING (nom)
JOIN player_catalog e ON e.candidate_id = w.candidate_id
JOIN name_forms typed ON typed.name = r.club
JOIN name_forms listed ON listed.name = e.club
LEFT JOIN (SELECT DISTINCT * FROM match_with_club WHERE same_club) a USING (source_file, row_index)
WHERE typed.match_key NOT IN ('', listed.match_key) AND listed.match_key <> ''
