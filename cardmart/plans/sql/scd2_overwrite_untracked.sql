-- Card versions, without keys, with holder and expiry from the last extract within each.
-- uses: gold_dim_card
SELECT v.* REPLACE (s.customer_id AS customer_id, s.expiry_date::VARCHAR AS expiry_date,
                    s.is_expired AS is_expired),
       s.extract_date AS last_seen
FROM gold_dim_card v JOIN silver_cards s
  ON s.card_id = v.card_id AND s.extract_date >= v.start_date
 AND (v.end_date IS NULL OR s.extract_date < v.end_date)
QUALIFY s.extract_date = max(s.extract_date) OVER (PARTITION BY v.card_id, v.start_date)
