-- The catalogue entries with a usable name, and their place among homonyms.
-- uses: name_forms, parse_market_values
SELECT c.*, f.* EXCLUDE (name), v.market_value,
       min(candidate_id) OVER (PARTITION BY match_key) AS kept_id,
       count(*) OVER (PARTITION BY match_key) AS group_size
FROM player_catalog c
JOIN name_forms f ON f.name = c.player_name
JOIN parse_market_values v USING (candidate_id)
WHERE len(words) > 0
