-- Every distinct name in the tables with its match key and its reordered forms.
WITH typed AS (
    SELECT nom AS name FROM rosters UNION SELECT club FROM rosters
    UNION SELECT nom FROM report_rows
    UNION SELECT player_name FROM player_catalog UNION SELECT club FROM player_catalog
    UNION SELECT input_name FROM result_log UNION SELECT matched_name FROM result_log
    UNION SELECT input_name FROM result_store UNION SELECT matched_name FROM result_store
    UNION SELECT input_name FROM reviewed_pairs UNION SELECT candidate_name FROM reviewed_pairs
), split AS (
    SELECT name,
           regexp_extract_all(name, '[^\p{Z}\t-\r\x1c-\x1f\x85]+') AS tokens,
           strip_accents(regexp_replace(name, '[æÆ]', 'ae', 'g')) AS folded,
           regexp_replace(folded, '[^A-Za-z0-9\p{Z}\t-\r\x1c-\x1f\x85-]', '', 'g') AS kept,
           len(tokens) - if(len(tokens) > 2, 2, 1) AS given,
           list_position(list_transform(tokens, lambda t:
               regexp_matches(t, '\p{Lu}') AND NOT regexp_matches(t, '[\p{Ll}\p{Lt}]')
           ), true) AS capitals
    FROM typed
    WHERE name IS NOT NULL
)
SELECT name,
       replace(lower(
           regexp_replace(kept, '^[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+$', '', 'g')
       ), '-', ' ') AS match_key,
       list_sort(regexp_extract_all(match_key, '[a-z0-9]+')) AS words,
       length(
           regexp_replace(name, '^[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+$', '', 'g')
       ) < 7 AS too_short,
       CASE WHEN len(tokens) > 0 THEN concat(
           upper(replace(array_to_string(tokens[given + 1:], ' '), 'ß', 'ss')),
           ' ', array_to_string(tokens[:given], ' ')
       ) END AS surname_first,
       concat(array_to_string(list_reverse(tokens), ' ')) AS reversed_tokens,
       CASE WHEN capitals > 0 THEN concat(
           tokens[capitals], ' ',
           array_to_string(tokens[:capitals - 1] || tokens[capitals + 1:], ' ')
       ) ELSE name END AS capitals_first
FROM split
