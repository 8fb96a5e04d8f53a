-- uses: stream_upsert_results
SELECT * EXCLUDE (result_id),
       CASE WHEN result_id IS NULL THEN 'kept'
            WHEN input_name IN (SELECT input_name FROM result_store) THEN 'replaced'
            ELSE 'inserted' END AS merge_action
FROM stream_upsert_results
