-- The differences between each card extract and the one before.
-- uses: silver_cards
WITH carried AS (
    SELECT * REPLACE ((SELECT min(extract_date) FROM raw_cards r WHERE r.extract_date > s.extract_date)
                      AS extract_date)
    FROM silver_cards s
), compared AS (
    SELECT extract_date, card_id,
           CASE WHEN o.card_id IS NULL THEN 'INSERT' WHEN n.card_id IS NULL THEN 'DELETE'
                ELSE 'UPDATE' END AS change_type,
           if(change_type = 'UPDATE', concat_ws(',',
               if(o.customer_id IS DISTINCT FROM n.customer_id, 'customer_id', NULL),
               if(o.card_type IS DISTINCT FROM n.card_type, 'card_type', NULL),
               if(o.card_status IS DISTINCT FROM n.card_status, 'card_status', NULL),
               if(o.credit_limit IS DISTINCT FROM n.credit_limit, 'credit_limit', NULL),
               if(o.expiry_date IS DISTINCT FROM n.expiry_date, 'expiry_date', NULL)), NULL) AS changed_columns,
           o.credit_limit AS old_limit, n.credit_limit AS new_limit
    FROM carried o FULL JOIN silver_cards n USING (extract_date, card_id)
)
SELECT * FROM compared WHERE extract_date IS NOT NULL AND changed_columns IS DISTINCT FROM ''
