-- Card versions, without keys: from each version, jump to the first later row that contradicts it.
-- uses: silver_cards
WITH RECURSIVE ended AS (
    SELECT *, (SELECT min(later.extract_date) FROM silver_cards later
               WHERE later.card_id = v.card_id AND later.extract_date > v.extract_date
                 AND (later.card_type <> v.card_type OR later.credit_limit <> v.credit_limit
                      OR later.card_status <> v.card_status)) AS end_date
    FROM silver_cards v
), opened AS (
    SELECT card_id, min(extract_date) AS extract_date FROM ended GROUP BY card_id
    UNION ALL
    SELECT card_id, end_date FROM opened JOIN ended USING (card_id, extract_date)
)
SELECT card_id, customer_id, card_type, card_status, expiry_date::VARCHAR AS expiry_date, credit_limit,
       card_tier, is_expired, available_credit, extract_date AS start_date, end_date,
       end_date IS NULL AS is_current
FROM ended SEMI JOIN opened USING (card_id, extract_date)
