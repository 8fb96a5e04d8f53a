-- Each searched name with its scored entries, homonyms included.
-- uses: pair_scores
SELECT p.nom, p.shared_tokens, s.score, e.*
FROM token_pairs p
JOIN pair_scores s ON s.name = p.nom AND s.other_name = p.player_name
JOIN catalog_entries e USING (candidate_id)
