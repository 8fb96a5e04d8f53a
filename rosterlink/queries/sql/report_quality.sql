-- uses: consolidate_report_rows
SELECT source_file, count(*) AS row_count,
       count(*) FILTER (controle = 'A verifier') AS review_rows,
       count(*) FILTER (regexp_matches(r.dob, '[^\p{Z}\t-\r\x1c-\x1f\x85]') AND standard IS NULL)
           AS lost_dates,
       count(*) FILTER (NOT regexp_full_match(r.valeur, '(-?\d+(\.\d+)?)?')) AS bad_values,
       count(copies) AS kept_rows, count(*) - count(copies) AS duplicate_rows
FROM report_rows r
LEFT JOIN date_texts ON text = r.dob
LEFT JOIN consolidate_report_rows USING (source_file, row_index)
GROUP BY source_file
