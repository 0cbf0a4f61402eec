-- Facts that are at least the third on their card within ten minutes.
-- uses: facts
SELECT transaction_id, card_id, authorized_at, count(*) OVER span AS span_count,
       (sum(amount) OVER span)::DECIMAL(28, 2) AS span_amount,
       count(*) FILTER (is_fraud) OVER span AS span_fraud_count
FROM facts WHERE authorized_at IS NOT NULL
WINDOW span AS (PARTITION BY card_id ORDER BY authorized_at RANGE INTERVAL 10 MINUTES PRECEDING)
QUALIFY span_count >= 3
