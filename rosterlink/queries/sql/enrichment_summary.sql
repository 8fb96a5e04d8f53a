SELECT run_id, count(*) AS processed, count(DISTINCT input_name) AS distinct_names,
       count(*) FILTER (market_value > 0 OR player_status <> 'inconnu') AS updated,
       processed - updated AS unprocessed,
       count(*) FILTER (review IS NULL AND matched_name <> '') AS matched,
       count(*) FILTER (review = 'A verifier') AS to_review,
       count(*) FILTER (error_text <> '') AS with_error,
       min(resolved_at) AS first_at, max(resolved_at) AS last_at
FROM (SELECT DISTINCT * FROM result_log)
GROUP BY run_id
