-- The population stability index of each month's scores against the twelve months before.
-- uses: facts
WITH scored AS (
    SELECT date_trunc('month', transaction_date)::DATE AS month_start,
           if(fraud_score BETWEEN 0 AND 1, fraud_score, NULL) AS score,
           CASE WHEN score IS NULL THEN 10 WHEN score = 1 THEN 9 ELSE floor(score * 10) END AS bin
    FROM facts
), grid AS (
    SELECT month_start, unnest(range(11)) AS bin FROM (SELECT DISTINCT month_start FROM scored)
), counted AS (
    SELECT month_start,
           (SELECT count(*) FROM scored s WHERE s.bin = g.bin AND s.month_start = g.month_start) AS new_rows,
           (SELECT count(*) FROM scored s
            WHERE s.bin = g.bin AND date_diff('month', s.month_start, g.month_start) BETWEEN 1 AND 12) AS old_rows
    FROM grid g
), shares AS (
    SELECT month_start, (new_rows + 0.5) / (sum(new_rows) OVER same_month + 5.5) AS new_share,
           (old_rows + 0.5) / (nullif(sum(old_rows) OVER same_month, 0) + 5.5) AS old_share
    FROM counted WINDOW same_month AS (PARTITION BY month_start)
), indexed AS (
    SELECT month_start, sum((new_share - old_share) * ln(new_share / old_share)) AS psi FROM shares GROUP BY month_start
)
SELECT month_start, count(*) AS transactions, count(*) FILTER (score IS NULL) / count(*) AS unscored_share,
       avg(score) AS avg_score, psi,
       CASE WHEN psi >= 0.25 THEN 'LARGE' WHEN psi >= 0.1 THEN 'MODERATE' WHEN psi IS NOT NULL THEN 'NONE' END AS shift
FROM scored JOIN indexed USING (month_start) GROUP BY month_start, psi
