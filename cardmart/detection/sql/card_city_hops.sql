-- In-person facts within an hour of the previous one in another city.
-- uses: linked_facts
SELECT transaction_id, card_id, merchant_city AS city, lag(transaction_id) OVER w AS previous_transaction_id,
       lag(merchant_city) OVER w AS previous_city,
       (epoch_us(authorized_at) - epoch_us(lag(authorized_at) OVER w)) // 1000000 AS gap_seconds
FROM linked_facts WHERE channel IN ('POS', 'ATM') AND authorized_at IS NOT NULL AND merchant_city IS NOT NULL
WINDOW w AS (PARTITION BY card_id ORDER BY authorized_at, transaction_id)
QUALIFY city <> previous_city AND authorized_at <= lag(authorized_at) OVER w + INTERVAL 1 HOUR
