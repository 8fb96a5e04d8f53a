-- uses: date_texts
SELECT source_file, row_index, strict_day AS birth_date, standard AS standard_dob
FROM report_rows LEFT JOIN date_texts ON text = dob
