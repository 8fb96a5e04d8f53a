-- uses: score_name_pairs
WITH judged AS (
    UNPIVOT (SELECT s.*, is_match FROM score_name_pairs s JOIN reviewed_pairs USING (review_id))
    ON sort_score, partial_score, set_score, score INTO NAME scorer VALUE reached
), levels AS (
    SELECT scorer, unnest(range(50, 101))::INTEGER AS threshold
    FROM (VALUES ('sort_score'), ('partial_score'), ('set_score'), ('score')) scorers(scorer)
)
SELECT scorer, threshold,
       count(*) FILTER (reached >= threshold AND is_match) AS true_accepts,
       count(*) FILTER (reached >= threshold AND NOT is_match) AS false_accepts,
       count(*) FILTER (reached < threshold AND is_match) AS false_rejects,
       true_accepts / nullif(true_accepts + false_accepts, 0) AS match_precision,
       true_accepts / nullif(true_accepts + false_rejects, 0) AS match_recall
FROM levels LEFT JOIN judged USING (scorer)
GROUP BY scorer, threshold
