-- Rings found by passing the least card id along ties until nothing changes.
-- uses: facts
WITH RECURSIVE ties AS (
    SELECT 'card:' || card_id AS card, 'merchant:' || merchant_id AS merchant, card_id, sum(amount) AS amount
    FROM facts WHERE is_fraud GROUP BY ALL HAVING count(*) >= 2
), arcs(here, there) AS (
    SELECT card, merchant FROM ties UNION ALL SELECT merchant, card FROM ties
), reached(node, ring_id) USING KEY (node) AS (
    SELECT DISTINCT card, card_id FROM ties
    UNION ALL
    SELECT there, min(r.ring_id) FROM reached r JOIN arcs ON here = r.node
    LEFT JOIN recurring.reached known ON known.node = there
    WHERE known.ring_id IS NULL OR r.ring_id < known.ring_id GROUP BY there
), rings AS (
    SELECT ring_id, count(DISTINCT card) AS ring_cards, count(DISTINCT merchant) AS ring_merchants,
           sum(amount)::DECIMAL(28, 2) AS ring_fraud_amount
    FROM ties JOIN reached ON node = card GROUP BY ring_id
)
SELECT split_part(node, ':', 1) AS member_type, node[instr(node, ':') + 1:] AS member_id, rings.*
FROM reached JOIN rings USING (ring_id)
