-- Links that were missing when a fact was loaded, and when their member first appeared.
-- uses: linked_facts
WITH missing(transaction_id, dimension, natural_id, loaded_on, repaired_on) AS (
    SELECT transaction_id, 'customer', customer_id, extract_date,
           (SELECT min(start_date) FROM gold_dim_customer d WHERE d.customer_id = f.customer_id)
    FROM linked_facts f WHERE customer_start IS NULL
    UNION ALL
    SELECT transaction_id, 'card', card_id, extract_date,
           (SELECT min(start_date) FROM gold_dim_card d WHERE d.card_id = f.card_id)
    FROM linked_facts f WHERE card_start IS NULL
    UNION ALL
    SELECT transaction_id, 'merchant', merchant_id, extract_date,
           (SELECT min(start_date) FROM gold_dim_merchant d WHERE d.merchant_id = f.merchant_id)
    FROM linked_facts f WHERE merchant_start IS NULL
)
SELECT *, (repaired_on - loaded_on)::INT AS days_waited FROM missing
