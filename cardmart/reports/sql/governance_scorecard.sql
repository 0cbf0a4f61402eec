-- Checks passed per load and section, and their movement.
-- uses: quality_report
WITH checks AS (
    SELECT *, lag(status) OVER (PARTITION BY section, table_name, check_name ORDER BY extract_date) AS was
    FROM quality_report WHERE status IS NOT NULL
), sections AS (
    SELECT extract_date, coalesce(section, 'all') AS section, count(*) AS checks,
           count(*) FILTER (status = 'PASS') AS passed, avg((status = 'PASS')::INT) AS pass_rate,
           sum(measured)::BIGINT AS violations,
           if(count(was) > 0, count(*) FILTER (status = 'FAIL' AND was = 'PASS'), NULL) AS newly_failed
    FROM checks c GROUP BY extract_date, ROLLUP (c.section)
)
SELECT * EXCLUDE newly_failed,
       violations - lag(violations) OVER (PARTITION BY section ORDER BY extract_date) AS violations_change,
       newly_failed
FROM sections
