-- uses: daily_player_values
WITH closing AS (
    SELECT player_key, date_trunc('month', run_day)::DATE AS month_start,
           arg_max(market_value, run_day) AS worth
    FROM daily_player_values
    WHERE market_value > 0
    GROUP BY player_key, month_start
), moves AS (
    SELECT later.month_start, player_key, earlier.worth AS old_value, later.worth AS new_value,
           round(later.worth - earlier.worth, 6) AS value_change,
           if(value_change > 0, 'up', 'down') AS direction
    FROM closing later JOIN closing earlier USING (player_key)
    WHERE earlier.month_start + INTERVAL 1 MONTH = later.month_start AND value_change <> 0
)
SELECT month_start, direction,
       (row_number() OVER (
           PARTITION BY month_start, direction ORDER BY abs(value_change) DESC, player_key
       ))::INTEGER AS mover_rank,
       player_key, old_value, new_value, value_change
FROM moves
QUALIFY mover_rank <= 10
