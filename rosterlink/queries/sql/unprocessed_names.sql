SELECT DISTINCT result_id, run_id, input_name,
       if(error_text <> '', error_text, 'Traitement incomplet') AS error_text
FROM result_log
WHERE result_log.error_text <> '' OR (player_status = 'inconnu' AND market_value <= 0)
