-- Partner file lines without line end and byte order mark, split into fields.
WITH stripped AS (
    SELECT file_name, line_no, regexp_replace(line_text, '\r$', '') AS unended FROM landing_lines
)
SELECT file_name, line_no,
       if(line_no = 1, regexp_replace(unended, '^\x{FEFF}', ''), unended) AS content,
       regexp_extract_all(unended || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1) AS fields,
       'TransactionID,CustomerID,CardID,MerchantID,Amount,Currency,'
           || 'TransactionType,Channel,FraudScore,TransactionDate,SourceFileName' AS agreed_header
FROM stripped
