-- uses: daily_player_values
SELECT player_key, arg_max(nom, run_day) AS nom, arg_max(market_value, run_day) AS market_value,
       min(run_day) AS first_day, max(run_day) AS last_day, count(*) AS days_seen,
       max(market_value) FILTER (market_value > 0) AS peak_value,
       first(run_day ORDER BY market_value DESC, run_day) FILTER (market_value > 0) AS peak_day
FROM daily_player_values
GROUP BY player_key
