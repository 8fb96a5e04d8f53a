-- uses: name_forms
SELECT source_file, row_index, if(flagged, nom, name) AS nom,
       if(flagged, '', coalesce(reversed_tokens, '')) AS nom_inverse,
       if(flagged, '', coalesce(birth_date, '')) AS dob, '08/01/2025' AS run_date,
       if(flagged, NULL, coalesce(market_value, 0)) AS valeur,
       if(flagged, '', if(matched_name <> '', surname_first, capitals_first)) AS nom2,
       if(flagged, '', coalesce(contract_end, '')) AS fin_contrat,
       if(input_name IS NULL, '', review) AS controle
FROM (
    SELECT *, review = 'A verifier' AS flagged, coalesce(nullif(matched_name, ''), nom) AS shown
    FROM rosters LEFT JOIN result_store ON input_name = nom
)
LEFT JOIN name_forms ON name = shown
