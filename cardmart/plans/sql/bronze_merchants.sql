-- Merchants as they come back from CSV, with the default load time in place of the source's.
SELECT nullif(COLUMNS(* EXCLUDE (extract_date, load_date)), ''), extract_date,
       TIMESTAMP '2026-01-01 06:00:00' AS load_date
FROM raw_merchants
