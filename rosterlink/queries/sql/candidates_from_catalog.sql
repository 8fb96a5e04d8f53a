-- uses: scored_entries
SELECT nom, candidate_id, shared_tokens, group_size - 1 AS homonyms_dropped, score
FROM scored_entries
WHERE candidate_id = kept_id
