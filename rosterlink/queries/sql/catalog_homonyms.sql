-- uses: catalog_entries, date_texts
SELECT e.candidate_id, e.match_key, e.kept_id, e.group_size,
       e.market_value > kept.market_value AS worth_more,
       born.lenient_day = kept_born.lenient_day AS same_birth_date
FROM catalog_entries e
JOIN catalog_entries kept ON kept.candidate_id = e.kept_id
LEFT JOIN date_texts born ON born.text = e.birth_date
LEFT JOIN date_texts kept_born ON kept_born.text = kept.birth_date
WHERE e.candidate_id <> e.kept_id
