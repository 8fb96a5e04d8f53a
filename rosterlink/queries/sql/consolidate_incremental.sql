-- uses: date_texts
SELECT nom, standard AS dob, run_date, valeur, nom2, source_file, row_index,
       if(received_at < TIMESTAMPTZ '2024-12-01 00:00:00+00', 1, 2) AS load_number
FROM report_rows LEFT JOIN date_texts ON text = dob
QUALIFY row_number() OVER (
    PARTITION BY nom, standard, run_date, valeur, nom2 ORDER BY load_number, source_file, row_index
) = 1
