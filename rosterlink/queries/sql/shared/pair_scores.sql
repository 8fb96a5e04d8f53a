-- The scores of all candidate and judged pairs.
-- uses: token_pairs
WITH compared AS (
    SELECT nom, player_name FROM token_pairs
    UNION SELECT input_name, candidate_name FROM reviewed_pairs
)
-- continues: scoring
