-- Merchant versions, without keys, that also end when a merchant is missing from an extract.
-- uses: silver_merchants
WITH RECURSIVE ended AS (
    SELECT *,
           (SELECT min(s.extract_date) FROM silver_merchants s
            WHERE s.merchant_id = v.merchant_id AND s.extract_date > v.extract_date
              AND (s.merchant_category <> v.merchant_category OR s.risk_level <> v.risk_level
                   OR s.city <> v.city)) AS changed_on,
           (SELECT min(d.extract_date) FROM (SELECT DISTINCT extract_date FROM raw_merchants) d
            WHERE d.extract_date > v.extract_date AND d.extract_date NOT IN (
                SELECT s.extract_date FROM silver_merchants s WHERE s.merchant_id = v.merchant_id)) AS gone_on
    FROM silver_merchants v
), followed AS (
    SELECT *, (SELECT min(s.extract_date) FROM silver_merchants s
               WHERE s.merchant_id = v.merchant_id AND s.extract_date >= least(changed_on, gone_on)) AS next_on
    FROM ended v
), opened AS (
    SELECT merchant_id, min(extract_date) AS extract_date FROM ended GROUP BY merchant_id
    UNION ALL
    SELECT merchant_id, next_on FROM opened JOIN followed USING (merchant_id, extract_date)
)
SELECT * EXCLUDE (extract_date, changed_on, gone_on), extract_date AS start_date,
       least(changed_on, gone_on) AS end_date, end_date IS NULL AS is_current,
       CASE end_date WHEN changed_on THEN 'CHANGED' WHEN gone_on THEN 'DELETED' END AS end_reason
FROM ended SEMI JOIN opened USING (merchant_id, extract_date)
