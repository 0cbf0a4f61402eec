-- Daily totals, with the facts that came over a week behind earlier extracts counted apart.
-- uses: facts
WITH timed AS (
    SELECT *, (transaction_date + 7 < (SELECT max(e.transaction_date) FROM facts e
                                       WHERE e.extract_date < f.extract_date)) IS TRUE AS late
    FROM facts f
)
SELECT transaction_date, channel, count(*) FILTER (NOT late) AS transactions,
       sum(if(late, 0, amount))::DECIMAL(28, 2) AS revenue, count(*) FILTER (is_fraud AND NOT late) AS fraud_count,
       count(*) FILTER (late) AS late_transactions, sum(if(late, amount, 0))::DECIMAL(28, 2) AS late_amount
FROM timed GROUP BY ALL
