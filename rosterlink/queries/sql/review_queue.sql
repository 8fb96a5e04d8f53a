SELECT source_file, row_index, nom, run_date,
       count(*) OVER (PARTITION BY nom) AS times_flagged,
       min(received_at) OVER (PARTITION BY nom) AS first_flagged_at
FROM report_rows
WHERE controle = 'A verifier'
