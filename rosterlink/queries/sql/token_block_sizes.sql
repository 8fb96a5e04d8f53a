-- uses: catalog_entries
WITH typed AS (
    SELECT unnest(list_distinct(words)) AS token
    FROM name_forms
    WHERE NOT too_short AND name IN (SELECT nom FROM rosters)
), listed AS (
    SELECT unnest(list_distinct(words)) AS token FROM catalog_entries
)
SELECT token, roster_names, entries AS catalog_entries, roster_names * entries AS pairs,
       pairs / (sum(pairs) OVER ())::DOUBLE AS pair_share
FROM (SELECT token, count(*) AS roster_names FROM typed GROUP BY token)
JOIN (SELECT token, count(*) AS entries FROM listed GROUP BY token) USING (token)
