-- Each searched name with the entries that share a token with it, homonyms included.
-- uses: catalog_entries
SELECT nom, candidate_id, player_name, count(DISTINCT token)::INTEGER AS shared_tokens
FROM (
    SELECT name AS nom, unnest(words) AS token
    FROM name_forms
    WHERE NOT too_short AND name IN (SELECT nom FROM rosters)
)
JOIN (SELECT candidate_id, player_name, unnest(words) AS token FROM catalog_entries) USING (token)
GROUP BY nom, candidate_id, player_name
