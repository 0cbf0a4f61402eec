-- Cards as they come back from CSV, stamped with the default load time.
SELECT nullif(COLUMNS(* EXCLUDE extract_date), ''), extract_date,
       TIMESTAMP '2026-01-01 06:00:00' AS load_date
FROM raw_cards
