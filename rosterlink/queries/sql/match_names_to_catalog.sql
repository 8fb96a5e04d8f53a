-- uses: scored_entries
SELECT nom, candidate_id, player_name, score, market_value,
       count(*) OVER (PARTITION BY nom, score) AS tied, tied > 1 OR group_size > 1 AS ambiguous
FROM scored_entries
WHERE candidate_id = kept_id AND score >= 90
QUALIFY row_number() OVER (
    PARTITION BY nom ORDER BY score DESC, market_value DESC, candidate_id
) = 1
