-- Where the rows of each gateway file ended up.
-- uses: judged_transactions
WITH traced AS (
    SELECT *, min(extract_date) FILTER (reason IS NULL) OVER (PARTITION BY transaction_id) AS loaded_on
    FROM judged_transactions
)
SELECT extract_date, source_file_name, count(*) AS rows_received,
       count(*) FILTER (reason = 'MISSING_ID') AS rows_missing_id,
       count(*) FILTER (reason = 'DUPLICATE') AS rows_duplicate,
       count(*) FILTER (reason IN ('BAD_AMOUNT', 'BAD_DATE', 'FUTURE_DATE')) AS rows_invalid,
       count(*) FILTER (reason IS NULL AND loaded_on < extract_date) AS rows_already_loaded,
       count(*) FILTER (reason IS NULL AND loaded_on = extract_date) AS rows_loaded,
       sum(if(reason IS NULL AND loaded_on = extract_date, paid, 0))::DECIMAL(28, 2) AS amount_loaded
FROM traced GROUP BY ALL
