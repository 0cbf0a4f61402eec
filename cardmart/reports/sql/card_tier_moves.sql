-- Card changes per load and pair of tiers.
-- uses: gold_dim_card
SELECT n.start_date AS changed_on, o.card_tier AS from_tier, n.card_tier AS to_tier,
       CASE WHEN o.card_tier = n.card_tier THEN 'SAME' WHEN n.credit_limit > o.credit_limit THEN 'UP'
            ELSE 'DOWN' END AS direction,
       count(*) AS cards, count(*) FILTER (n.credit_limit > o.credit_limit) AS limits_raised,
       count(*) FILTER (n.credit_limit < o.credit_limit) AS limits_cut,
       (sum(n.credit_limit) - sum(o.credit_limit))::DECIMAL(28, 2) AS net_limit_change,
       count(*) FILTER (n.card_type <> o.card_type) AS type_changes,
       count(*) FILTER (n.card_status <> o.card_status) AS status_changes
FROM gold_dim_card o JOIN gold_dim_card n ON n.card_id = o.card_id AND n.start_date = o.end_date GROUP BY ALL
