-- Risk after twenty hops, which alternate between merchants and cards.
-- uses: facts
WITH RECURSIVE seeds AS (
    SELECT card_id, max(if(transaction_id IN (SELECT transaction_id FROM fraud_reviews WHERE is_confirmed), 1, 0))
                    ::DOUBLE AS seed
    FROM facts GROUP BY card_id
), arcs(from_type, from_id, to_type, to_id, seed) AS (
    SELECT 'card', card_id, 'merchant', merchant_id, NULL::DOUBLE FROM facts
    UNION
    SELECT 'merchant', merchant_id, 'card', card_id, seed FROM facts JOIN seeds USING (card_id)
), spread(hop, member_type, member_id, neighbours, risk) AS (
    SELECT 0, 'card', card_id, 0::BIGINT, seed FROM seeds
    UNION ALL
    SELECT hop + 1, to_type, to_id, count(*), coalesce(0.15 * max(seed) + 0.85 * avg(risk), avg(risk))
    FROM spread JOIN arcs ON from_type = member_type AND from_id = member_id
    WHERE hop < 20 GROUP BY hop, to_type, to_id
)
SELECT member_type, member_id, neighbours, risk FROM spread WHERE hop >= 19
