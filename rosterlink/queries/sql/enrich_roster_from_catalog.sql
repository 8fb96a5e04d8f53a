-- uses: match_names_to_catalog
SELECT source_file, row_index, coalesce(e.player_name, r.nom) AS nom,
       coalesce(reversed_tokens, '') AS nom_inverse, coalesce(birth_date, '') AS dob,
       '08/01/2025' AS run_date, e.market_value AS valeur, coalesce(surname_first, '') AS nom2,
       CASE WHEN candidate_id IS NULL THEN ''
            WHEN e.market_value = -1 THEN 'fin de carriere'
            WHEN coalesce(contract_end, '') IN ('', '-') THEN '?'
            ELSE contract_end END AS fin_contrat,
       CASE WHEN candidate_id IS NULL THEN 'A verifier' END AS controle
FROM rosters r
LEFT JOIN match_names_to_catalog USING (nom)
LEFT JOIN catalog_entries e USING (candidate_id)
