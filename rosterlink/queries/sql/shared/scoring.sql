-- The scores of the `compared` pairs of names. Common subsequences are found with one bit per
-- character, so this statement fails if both names of a pair are over 125 characters long.
WITH pairs AS (
    SELECT a.name AS name, b.name AS other_name, a.match_key AS key, b.match_key AS other_key,
           a.words AS words, b.words AS other_words,
           list_sort(list_intersect(a.words, b.words)) AS shared
    FROM compared
    JOIN name_forms a ON a.name = nom
    JOIN name_forms b ON b.name = player_name
), texts AS (
    SELECT *, array_to_string(shared, ' ') AS stem,
           array_to_string(shared || list_sort(list_distinct(
               list_filter(words, lambda w: NOT list_contains(shared, w)))), ' ') AS own,
           array_to_string(shared || list_sort(list_distinct(
               list_filter(other_words, lambda w: NOT list_contains(shared, w)))), ' ') AS other
    FROM pairs
), comparisons AS (
    SELECT name, other_name, len(words) * len(other_words) = 0 AS blank, unnest([
        {scorer: 'sort', a: array_to_string(words, ' '), b: array_to_string(other_words, ' ')},
        {scorer: 'set', a: stem, b: own},
        {scorer: 'set', a: stem, b: other},
        {scorer: 'set', a: own, b: other},
        {scorer: 'partial', a: key, b: other_key}
    ], recursive := true)
    FROM texts
), masked AS (
    SELECT *, (1::HUGEINT << length(a)) - 1 AS ones,
           list_transform(range(1, length(b) + 1), lambda j: coalesce(list_sum(list_transform(
               range(length(a)), lambda i: if(a[i + 1] = b[j], 1::HUGEINT << i, 0))), 0)) AS masks
    FROM (
        FROM comparisons UNION ALL SELECT name, other_name, blank, scorer, b, a FROM comparisons
    )
    WHERE length(a) <= length(b) OR blank
), windows AS (
    SELECT name, other_name, blank, scorer, a, ones, unnest(CASE
        WHEN scorer <> 'partial' OR blank THEN [masks]
        ELSE list_transform(
            range(2 - length(a), length(b) + 1), lambda s: masks[greatest(s, 1):s + length(a) - 1])
    END) AS seen
    FROM masked
), ratios AS (
    SELECT name, other_name, scorer, if(blank, 0, 200::DOUBLE * (length(a) - bit_count(
        list_reduce(seen, lambda v, m: ((v + (v & m)) | (v - (v & m))) & ones, ones)
    )) / (length(a) + len(seen))) AS ratio
    FROM windows
)
SELECT name, other_name,
       max(ratio) FILTER (scorer = 'sort') AS sort_score,
       max(ratio) FILTER (scorer = 'partial') AS partial_score,
       max(ratio) FILTER (scorer = 'set') AS set_score,
       max(ratio) AS score
FROM ratios
GROUP BY name, other_name
