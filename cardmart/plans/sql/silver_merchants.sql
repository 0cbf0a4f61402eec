-- Cleansed merchants per extract.
-- uses: judged_merchants, proper_names
WITH cleaned AS (
    SELECT extract_date, merchant_id,
           (SELECT proper FROM proper_names WHERE raw_name = m.merchant_name) AS merchant_name,
           upper(trim(merchant_category, ' ')) AS merchant_category,
           (SELECT proper FROM proper_names WHERE raw_name = m.city) AS city,
           (SELECT proper FROM proper_names WHERE raw_name = m.country) AS country,
           upper(trim(risk_level, ' ')) AS risk_level
    FROM judged_merchants m WHERE reason IS NULL
)
SELECT *, risk_level = 'HIGH' AS is_high_risk,
       CASE merchant_category WHEN 'TRAVEL' THEN 'Premium' WHEN 'GAMBLING' THEN 'Risky'
            ELSE 'Standard' END AS merchant_segment
FROM cleaned
