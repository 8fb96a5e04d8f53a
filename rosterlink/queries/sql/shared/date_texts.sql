-- Every distinct date text in the tables with its strict and lenient readings.
WITH typed AS (
    SELECT dob AS text FROM report_rows UNION SELECT run_date FROM report_rows
    UNION SELECT birth_date FROM player_catalog UNION SELECT contract_end FROM player_catalog
), split AS (
    SELECT text,
           regexp_replace(text, '^[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+$', '', 'g')
               AS t,
           regexp_extract_all(t, '[0-9]+') AS n,
           lower(regexp_extract(t, '[\pL]+\.?')) AS word,
           ['janvier', 'février', 'mars', 'avril', 'mai', 'juin', 'juillet', 'août', 'septembre',
            'octobre', 'novembre', 'décembre'] AS french,
           ['janv.', 'févr.', 'mars', 'avr.', 'mai', 'juin', 'juil.', 'août', 'sept.', 'oct.',
            'nov.', 'déc.'] AS abbreviated,
           ['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec']
               AS english
    FROM typed
    WHERE text IS NOT NULL
), parsed AS (
    SELECT text, french,
           coalesce(
               try_cast(CASE
                   WHEN list_contains(n, '0000') THEN NULL
                   WHEN regexp_full_match(t, '\d\d? \pL+ \d{4}')
                       THEN n[2] || '-' || list_position(french, word) || '-' || n[1]
                   WHEN regexp_full_match(t, '\d\d?-\pL+-\d{4}')
                       THEN n[2] || '-' || list_position(english, word) || '-' || n[1]
                   WHEN regexp_full_match(t, '\d{4}(-\d\d?-|/\d\d?/)\d\d?')
                       THEN array_to_string(n, '-')
                   WHEN regexp_full_match(t, '\d\d?(/\d\d?/|-\d\d?-|\.\d\d?\.)\d{4}')
                     OR regexp_full_match(t, '(\d\d?[\p{Z}\t-\r\x1c-\x1f\x85]+){2}\d{4}')
                       THEN n[3] || '-' || n[2] || '-' || n[1]
               END AS DATE),
               try_cast(CASE
                   WHEN regexp_full_match(t, '\d\d?/\d\d?/\d{4}') AND n[3] <> '0000'
                       THEN n[3] || '-' || n[1] || '-' || n[2]
               END AS DATE)
           ) AS strict_day,
           coalesce(strict_day, try_cast(CASE
               WHEN list_contains(n, '0000') THEN NULL
               WHEN regexp_full_match(t, '\d\d? \pL+\. \d{4}')
                   THEN n[2] || '-' || list_position(abbreviated, word) || '-' || n[1]
               WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                   THEN t[:10]
           END AS DATE)) AS lenient_day
    FROM split
)
SELECT text, strict_day, lenient_day,
       day(strict_day) || ' ' || french[month(strict_day)] || strftime(strict_day, ' %Y')
           AS standard
FROM parsed
