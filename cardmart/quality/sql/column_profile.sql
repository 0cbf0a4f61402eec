-- The profile of every raw text column per extract.
-- uses: raw_text_values
WITH weighed AS (
    SELECT *, count(value) OVER (PARTITION BY table_name, extract_date, column_name, value) AS frequency
    FROM raw_text_values
)
SELECT table_name, extract_date, column_name, count(*) AS row_count, count(*) - count(value) AS missing_count,
       count(*) FILTER (value <> trim(value, ' ')) AS padded_count, count(DISTINCT value) AS distinct_count,
       min(length(value))::INT AS min_length, max(length(value))::INT AS max_length,
       first(value ORDER BY frequency DESC, value) AS top_value, max(frequency) AS top_count
FROM weighed GROUP BY ALL
