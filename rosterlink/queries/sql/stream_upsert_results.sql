-- uses: latest_results
SELECT * EXCLUDE (lookups) FROM latest_results
UNION ALL
SELECT *, NULL FROM result_store ANTI JOIN latest_results USING (input_name)
