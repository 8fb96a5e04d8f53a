-- uses: fresh_results, report_from_store, enrich_roster_from_catalog
WITH answered AS (
    SELECT source_file, row_index FROM rosters JOIN fresh_results USING (nom)
    WHERE store_state = 'fresh'
)
SELECT *, true AS from_store
FROM report_from_store SEMI JOIN answered USING (source_file, row_index)
UNION ALL
SELECT *, false
FROM enrich_roster_from_catalog ANTI JOIN answered USING (source_file, row_index)
