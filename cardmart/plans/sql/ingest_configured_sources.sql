-- The status and control totals of each configured source.
-- uses: raw_text_values
WITH totals AS (
    SELECT table_name, count(*) // count(DISTINCT column_name) AS records,
           count(*) - count(value)
               + if(table_name = 'raw_transactions',
                    (SELECT count(*) - count(authorized_at) FROM raw_transactions), 0) AS null_fields,
           sum(length(value)) AS characters
    FROM raw_text_values GROUP BY table_name
), entries AS (
    SELECT *, CASE WHEN NOT is_enabled THEN 'SKIPPED'
                   WHEN source_table IN ('raw_customers', 'raw_cards', 'raw_merchants', 'raw_transactions')
                   THEN 'COPIED' ELSE 'MISSING' END AS status
    FROM ingest_sources
)
SELECT source_id, source_table, target_table, status,
       if(status = 'COPIED', coalesce(records, 0), NULL)::BIGINT AS rows_landed,
       if(status = 'COPIED', coalesce(null_fields, 0), NULL)::BIGINT AS null_values,
       if(status = 'COPIED', coalesce(characters, 0), NULL)::BIGINT AS text_chars
FROM entries LEFT JOIN totals ON table_name = source_table
