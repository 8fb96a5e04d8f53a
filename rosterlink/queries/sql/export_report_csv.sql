SELECT source_file, row_index, coalesce(nom, '') AS nom, '' AS nom_inverse,
       coalesce(dob, '') AS dob, coalesce(run_date, '') AS run_date, coalesce(valeur, '') AS valeur,
       coalesce(nom2, '') AS nom2, coalesce(fin_contrat, '') AS fin_contrat,
       coalesce(controle, '') AS controle
FROM report_rows
