-- Facts per load and number of earlier extracts that could have held them.
-- uses: facts
WITH delayed AS (
    SELECT *, (SELECT count(*) FROM (SELECT DISTINCT extract_date AS taken FROM raw_transactions)
               WHERE taken >= f.transaction_date AND taken < f.extract_date)::INT AS loads_missed,
           count(*) OVER (PARTITION BY extract_date) AS load_size
    FROM facts f
)
SELECT extract_date, loads_missed, count(*) AS transactions, sum(amount)::DECIMAL(28, 2) AS revenue,
       count(*) FILTER (is_fraud) AS fraud_count, min(transaction_date) AS oldest_date,
       count(*) / load_size AS share_of_load
FROM delayed GROUP BY extract_date, loads_missed, load_size
