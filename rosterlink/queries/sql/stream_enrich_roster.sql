-- uses: enrich_roster_from_catalog
SELECT e.* REPLACE (strftime(make_timestamp(epoch_us(r.received_at)), '%d/%m/%Y') AS run_date)
FROM enrich_roster_from_catalog e JOIN rosters r USING (source_file, row_index)
