-- The spend bands per merchant category.
-- uses: linked_facts
SELECT merchant_category,
       count(*) FILTER (spend_category = 'Low Spend') AS low_count,
       count(*) FILTER (spend_category = 'Medium Spend') AS medium_count,
       count(*) FILTER (spend_category = 'High Spend') AS high_count,
       sum(if(spend_category = 'Low Spend', amount, 0))::DECIMAL(28, 2) AS low_revenue,
       sum(if(spend_category = 'Medium Spend', amount, 0))::DECIMAL(28, 2) AS medium_revenue,
       sum(if(spend_category = 'High Spend', amount, 0))::DECIMAL(28, 2) AS high_revenue,
       avg(high_value_indicator::INT) AS high_value_share
FROM linked_facts GROUP BY merchant_category
