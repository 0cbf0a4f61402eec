-- Cleansed cards per extract.
-- uses: judged_cards
SELECT extract_date, card_id, customer_id,
       upper(trim(card_type, ' ')) AS card_type, upper(trim(card_status, ' ')) AS card_status,
       credit AS credit_limit, expiry AS expiry_date,
       CASE WHEN credit >= 100000 THEN 'Platinum' WHEN credit >= 50000 THEN 'Gold' ELSE 'Silver' END AS card_tier,
       expiry < extract_date AS is_expired,
       (credit::DOUBLE * 0.8)::VARCHAR::DECIMAL(18, 2) AS available_credit
FROM judged_cards WHERE reason IS NULL
