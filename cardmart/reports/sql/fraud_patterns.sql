-- The cube of fraud over channel, merchant category and weekday.
-- uses: linked_facts
SELECT grouping(channel, merchant_category, day_name)::INT AS totalled, channel, merchant_category, day_name,
       count(*) AS transactions, count(*) FILTER (is_fraud) AS fraud_count,
       sum(if(is_fraud, amount, 0))::DECIMAL(28, 2) AS fraud_amount, avg(if(is_fraud, 1, 0)) AS fraud_rate,
       fraud_rate / (SELECT nullif(avg(if(is_fraud, 1, 0)), 0) FROM facts) AS lift
FROM linked_facts GROUP BY CUBE (channel, merchant_category, day_name) HAVING count(*) > 0
