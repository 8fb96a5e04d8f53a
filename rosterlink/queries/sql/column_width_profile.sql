SELECT header, greatest(length(header), found)::INTEGER AS longest, longest + 2 AS width,
       least(width, 50) AS capped_width
FROM (
    SELECT unnest(['NOM', 'DOB', 'DATE', 'VALEUR', 'NOM2', 'FIN-CONTRAT', 'CONTROLE']) AS header,
           unnest([max(length(nom)), max(length(dob)), max(length(run_date)), max(length(valeur)),
                   max(length(nom2)), max(length(fin_contrat)), max(length(controle))]) AS found
    FROM report_rows
)
