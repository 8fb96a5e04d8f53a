-- uses: date_texts
SELECT nom, standard AS dob, run_date, valeur, nom2, source_file, row_index,
       count(*) OVER same AS copies
FROM report_rows LEFT JOIN date_texts ON text = dob
WINDOW same AS (PARTITION BY nom, standard, run_date, valeur, nom2)
QUALIFY row_number() OVER (same ORDER BY source_file, row_index) = 1
