SELECT nom,
       CASE WHEN age <= 3600 THEN 'fresh' WHEN age > 3600 THEN 'stale' ELSE 'missing' END
           AS store_state,
       age AS age_seconds,
       if(age <= 3600, matched_name, NULL) AS matched_name,
       if(age <= 3600, market_value, NULL) AS market_value,
       if(age <= 3600, review, NULL) AS review
FROM (
    SELECT *, (epoch_us(TIMESTAMP '2025-01-08 12:00:00') - epoch_us(resolved_at)) / 1e6 AS age
    FROM (SELECT DISTINCT nom FROM rosters WHERE nom IS NOT NULL)
    LEFT JOIN result_store ON input_name = nom
)
