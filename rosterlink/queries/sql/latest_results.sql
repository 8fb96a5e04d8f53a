SELECT input_name, matched_name, market_value, player_status, contract_end, birth_date, review,
       error_text, resolved_at, result_id, count(*) OVER (PARTITION BY input_name) AS lookups
FROM (SELECT DISTINCT * FROM result_log WHERE input_name IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY input_name ORDER BY resolved_at DESC, result_id DESC) = 1
