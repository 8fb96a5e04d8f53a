-- uses: observations
WITH known AS (
    SELECT DISTINCT match_key, received_at,
           max((run_day, received_at, source_file, row_index, market_value))
               OVER (PARTITION BY match_key ORDER BY received_at) AS best
    FROM observations
)
SELECT source_file, row_index, best[1] AS run_day, best[5] AS market_value
FROM rosters r
LEFT JOIN name_forms f ON name = nom
ASOF LEFT JOIN known ON known.match_key = f.match_key AND r.received_at >= known.received_at
