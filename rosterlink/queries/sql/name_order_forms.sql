-- uses: name_forms
SELECT source_file, row_index, nom, surname_first,
       coalesce(reversed_tokens, '') AS reversed_tokens, capitals_first
FROM rosters LEFT JOIN name_forms ON name = nom
