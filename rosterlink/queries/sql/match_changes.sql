-- uses: name_forms
SELECT result_id, input_name, resolved_at, lag(matched_name) OVER lookups AS old_name,
       matched_name AS new_name
FROM (SELECT DISTINCT * FROM result_log) JOIN name_forms ON name = matched_name
WHERE input_name IS NOT NULL AND review IS NULL AND matched_name <> ''
WINDOW lookups AS (PARTITION BY input_name ORDER BY resolved_at, result_id)
QUALIFY match_key <> lag(match_key) OVER lookups
