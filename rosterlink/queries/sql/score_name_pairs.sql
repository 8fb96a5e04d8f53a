-- uses: pair_scores
SELECT review_id, sort_score, partial_score, set_score, score
FROM reviewed_pairs LEFT JOIN pair_scores ON name = input_name AND other_name = candidate_name
