-- uses: name_forms
WITH searched AS (
    SELECT name AS nom, match_key, words FROM name_forms
    WHERE name IN (SELECT nom FROM rosters) AND NOT too_short AND len(words) > 0
), captured AS (
    SELECT DISTINCT try(url_decode(split_part(url, '?query=', 2))) AS text,
           regexp_extract_all(text, '[a-z0-9]+') AS asked
    FROM search_pages
    WHERE html IS NOT NULL AND url = 'https://joueurs.example/recherche?query=' || url_encode(text)
), visits AS (
    SELECT nom, len(asked) AS size, text IN (match_key, regexp_replace(
               match_key, '^[^a-z0-9]+|[^a-z0-9]+$', '', 'g')) AS is_whole
    FROM searched JOIN captured ON list_has_all(words, asked) AND len(asked) > 0
    WHERE (is_whole OR text = array_to_string(asked, ' '))
      AND list_bool_and(list_transform(asked, lambda token:
          len(list_filter(asked, lambda own: own = token))
          <= len(list_filter(words, lambda own: own = token))))
)
SELECT nom, len(words)::INTEGER AS tokens, count(size) AS captured_searches,
       count(*) FILTER (len(words) > 6 AND size > 2 AND NOT is_whole) AS beyond_limit
FROM searched LEFT JOIN visits USING (nom)
GROUP BY nom, words
