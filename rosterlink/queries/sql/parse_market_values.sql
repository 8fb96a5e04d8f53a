SELECT candidate_id,
       coalesce(try_cast(replace(found.digits, ',', '.') AS DOUBLE), 0)
           / if(found.unit = 'K', 1000, 1) AS amount,
       if(retired, 'Fin de carrière', 'actif') AS player_status,
       if(retired, -1, amount) AS market_value
FROM (
    SELECT candidate_id, contains(status_text, 'Fin de carrière') AS retired, regexp_extract(
        value_text, '(\d+(?:,\d+)?)[\p{Z}\t-\r\x1c-\x1f\x85]*(mio\.|K)', ['digits', 'unit']
    ) AS found
    FROM player_catalog
)
