-- uses: name_forms
WITH RECURSIVE links AS (
    SELECT DISTINCT typed.match_key AS a, found.match_key AS b
    FROM (
        SELECT input_name, matched_name, review FROM result_log
        UNION SELECT input_name, matched_name, review FROM result_store
    )
    JOIN name_forms typed ON typed.name = input_name
    JOIN name_forms found ON found.name = matched_name
    WHERE review IS NULL AND len(typed.words) > 0 AND len(found.words) > 0
), both_ways AS (
    SELECT a, b FROM links UNION SELECT b, a FROM links
), reach(match_key, other) AS (
    SELECT a, a FROM both_ways
    UNION SELECT match_key, b FROM reach JOIN both_ways ON a = other
)
SELECT match_key, min(other) AS group_key, count(*) AS group_size,
       count(*) FILTER (other IN (SELECT b FROM links)) AS matched_keys
FROM reach
GROUP BY match_key
