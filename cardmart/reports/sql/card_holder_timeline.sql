-- Card versions, cut at every day on which their holder got a version.
-- uses: gold_dim_card, gold_dim_customer
WITH cuts AS (
    SELECT *, start_date AS cut FROM gold_dim_card
    UNION ALL
    SELECT k.*, c.start_date FROM gold_dim_card k JOIN gold_dim_customer c USING (customer_id)
    WHERE c.start_date > k.start_date AND (k.end_date IS NULL OR c.start_date < k.end_date)
)
SELECT card_id, cut AS start_date, lead(cut) OVER (PARTITION BY card_id ORDER BY cut) AS end_date,
       card_tier, card_status, credit_limit, k.customer_id, full_name, city, age_group
FROM cuts k ASOF LEFT JOIN gold_dim_customer c ON c.customer_id = k.customer_id AND c.start_date <= k.cut
