-- uses: name_forms
SELECT source_file, row_index, nom, surname_first AS nom_inverse, club, poste, remarque, received_at
FROM rosters LEFT JOIN name_forms ON name = nom
