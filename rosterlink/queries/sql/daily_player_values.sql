-- uses: observations
SELECT player_key, run_day, nom, market_value, count(*) OVER same AS observations,
       min(market_value) OVER same <> max(market_value) OVER same AS conflicting
FROM observations
WINDOW same AS (PARTITION BY player_key, run_day)
QUALIFY row_number() OVER (same ORDER BY received_at DESC, source_file DESC, row_index DESC) = 1
