-- Merchants whose visits were followed by fraud on at least three cards.
-- uses: facts
WITH visits AS (
    SELECT DISTINCT merchant_id, card_id, transaction_date,
           EXISTS (SELECT 1 FROM facts later WHERE later.is_fraud AND later.card_id = f.card_id
                   AND later.transaction_date - f.transaction_date BETWEEN 1 AND 30) AS followed
    FROM facts f WHERE is_fraud IS NOT TRUE
)
SELECT merchant_id, count(*) AS visits, count(*) FILTER (followed) AS followed_visits,
       count(DISTINCT card_id) FILTER (followed) AS cards_hit, avg(followed::INT) AS follow_rate
FROM visits GROUP BY merchant_id HAVING cards_hit >= 3
