-- The card versions valid at each month end, per tier and status.
-- uses: gold_dim_card
WITH snapshots AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(extract_date)), max(extract_date),
                                           INTERVAL 1 MONTH))) AS snapshot_date
    FROM raw_cards
)
SELECT snapshot_date, card_tier, card_status, count(*) AS cards, count(DISTINCT customer_id) AS holders,
       sum(credit_limit)::DECIMAL(28, 2) AS total_limit, sum(available_credit)::DECIMAL(28, 2) AS total_available,
       count(*) FILTER (expiry_date::DATE < snapshot_date) AS expired_cards
FROM snapshots JOIN gold_dim_card ON start_date <= snapshot_date AND coalesce(end_date, 'infinity') > snapshot_date
GROUP BY ALL
