-- uses: value_history
SELECT player_key, valid_from, valid_to, market_value FROM value_history
