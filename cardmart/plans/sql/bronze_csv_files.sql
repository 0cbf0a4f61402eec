-- The records of partner files with the agreed header.
-- uses: partner_lines
WITH records AS (
    SELECT file_name,
           list_transform(fields, lambda f: nullif(
               if(f LIKE '"%"', regexp_replace(f[2:-2], '\\(["\\])', '\1', 'g'), f), '')) AS v
    FROM partner_lines
    WHERE line_no > 1 AND trim(content, ' ') <> ''
      AND file_name IN (SELECT file_name FROM partner_lines WHERE line_no = 1 AND content = agreed_header)
)
SELECT file_name, v[1] AS transaction_id, v[2] AS customer_id, v[3] AS card_id, v[4] AS merchant_id,
       v[5] AS amount, v[6] AS currency, v[7] AS transaction_type, v[8] AS channel, v[9] AS fraud_score,
       v[10] AS transaction_date, v[11] AS source_file_name, len(v) <> 11 AS is_malformed
FROM records
