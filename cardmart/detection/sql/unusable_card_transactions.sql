-- Facts on a card that was expired, inactive or another customer's.
-- uses: facts, gold_dim_card
SELECT transaction_id, f.card_id, transaction_date, amount, card_status,
       (expiry_date::DATE < transaction_date) IS TRUE AS was_expired,
       (card_status <> 'ACTIVE') IS TRUE AS was_inactive, k.customer_id <> f.customer_id AS wrong_holder
FROM facts f JOIN gold_dim_card k
  ON k.card_id = f.card_id AND start_date <= transaction_date AND transaction_date < coalesce(end_date, 'infinity')
WHERE was_expired OR was_inactive OR wrong_holder
