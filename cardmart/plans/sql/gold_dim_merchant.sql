-- Merchant versions, without keys: from each version, jump to the first later row that contradicts it.
-- uses: silver_merchants
WITH RECURSIVE ended AS (
    SELECT *, (SELECT min(later.extract_date) FROM silver_merchants later
               WHERE later.merchant_id = v.merchant_id AND later.extract_date > v.extract_date
                 AND (later.merchant_category <> v.merchant_category OR later.risk_level <> v.risk_level
                      OR later.city <> v.city)) AS end_date
    FROM silver_merchants v
), opened AS (
    SELECT merchant_id, min(extract_date) AS extract_date FROM ended GROUP BY merchant_id
    UNION ALL
    SELECT merchant_id, end_date FROM opened JOIN ended USING (merchant_id, extract_date)
)
SELECT * EXCLUDE (extract_date, end_date), extract_date AS start_date, end_date, end_date IS NULL AS is_current
FROM ended SEMI JOIN opened USING (merchant_id, extract_date)
