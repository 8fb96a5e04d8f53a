-- uses: daily_player_values
WITH days AS (
    SELECT *, row_number() OVER (PARTITION BY player_key ORDER BY run_day)
            - row_number() OVER (PARTITION BY player_key, market_value ORDER BY run_day) AS stretch
    FROM daily_player_values
)
SELECT player_key, min(run_day) AS valid_from, lead(min(run_day)) OVER periods AS valid_to,
       market_value, lag(market_value) OVER periods AS previous_value, count(*) AS days_seen
FROM days
GROUP BY player_key, market_value, stretch
WINDOW periods AS (PARTITION BY player_key ORDER BY min(run_day))
