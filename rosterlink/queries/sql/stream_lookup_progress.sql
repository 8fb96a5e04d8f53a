SELECT run_id, to_timestamp(floor(epoch(resolved_at) / 3600) * 3600) AS hour_start,
       count(*) AS processed,
       count(*) FILTER (review IS NULL AND matched_name <> '') AS matched,
       count(*) FILTER (review = 'A verifier') AS to_review,
       count(*) FILTER (error_text <> '') AS with_error,
       count(*) FILTER (epoch_us(received_at) - epoch_us(resolved_at) > 3600e6) AS arrived_late
FROM (SELECT DISTINCT * FROM result_log)
GROUP BY run_id, hour_start
