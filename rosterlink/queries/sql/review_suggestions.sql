-- uses: scored_entries, normalize_names
SELECT nom,
       (row_number() OVER (
           PARTITION BY nom ORDER BY score DESC, market_value DESC, candidate_id
       ))::INTEGER AS suggestion_rank,
       candidate_id, player_name, score, roster_rows
FROM scored_entries JOIN normalize_names USING (nom)
WHERE candidate_id = kept_id
QUALIFY suggestion_rank <= 3 AND max(score) OVER (PARTITION BY nom) < 90
