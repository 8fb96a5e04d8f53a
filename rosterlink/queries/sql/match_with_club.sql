-- uses: scored_entries
SELECT source_file, row_index, candidate_id, score,
       CASE WHEN candidate_id IS NOT NULL
            THEN coalesce(nullif(typed.match_key, '') = listed.match_key, false) END AS same_club
FROM rosters r
LEFT JOIN scored_entries e ON e.nom = r.nom AND score >= 90
LEFT JOIN name_forms typed ON typed.name = r.club
LEFT JOIN name_forms listed ON listed.name = e.club
QUALIFY row_number() OVER (
    PARTITION BY source_file, row_index
    ORDER BY same_club DESC, score DESC, market_value DESC, candidate_id
) = 1
