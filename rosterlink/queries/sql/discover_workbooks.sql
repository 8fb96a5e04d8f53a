SELECT folder, file_path, octet_length(file_bytes) AS size_bytes,
       CASE WHEN size_bytes = 0 THEN 'empty'
            WHEN hex(file_bytes) LIKE '504B0304%' THEN 'zip'
            WHEN hex(file_bytes) LIKE 'D0CF11E0A1B11AE1%' THEN 'legacy'
            ELSE 'other' END AS container
FROM (
    SELECT 'rosters' AS folder, * FROM roster_files
    UNION ALL
    SELECT 'reports', * FROM report_files
)
WHERE lower(file_path) LIKE '%.xls' OR lower(file_path) LIKE '%.xlsx'
