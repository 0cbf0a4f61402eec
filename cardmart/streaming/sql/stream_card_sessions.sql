-- Runs of at least three events on a card, each under thirty minutes after the last.
-- uses: judged_transactions
WITH card_events AS (
    SELECT DISTINCT transaction_id, card_id, authorized_at FROM judged_transactions
    WHERE is_sound AND authorized_at IS NOT NULL
), marked AS (
    SELECT *, authorized_at >= lag(authorized_at) OVER (PARTITION BY card_id ORDER BY authorized_at)
                               + INTERVAL 30 MINUTES AS opens
    FROM card_events
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY card_id ORDER BY authorized_at) AS run FROM marked
)
SELECT card_id, min(authorized_at) AS first_at, max(authorized_at) AS last_at, count(*) AS event_count
FROM numbered GROUP BY card_id, run HAVING count(*) >= 3
