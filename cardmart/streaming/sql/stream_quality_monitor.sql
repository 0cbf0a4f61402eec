-- Fault counters per extract and gateway file.
-- uses: judged_transactions
SELECT extract_date, source_file_name, count(*) AS rows_seen, count(*) FILTER (lacks_id) AS missing_ids,
       count(*) FILTER (coalesce(paid, 0) = 0) AS bad_amounts, count(*) - count(dated) AS bad_dates,
       count(*) FILTER (dated > extract_date) AS future_dates, count(*) - count(score) AS missing_scores,
       count(*) FILTER (score < 0 OR score > 1) AS scores_out_of_range
FROM judged_transactions GROUP BY ALL
