-- The history checks after each load of a dimension.
-- uses: history_violations
SELECT * EXCLUDE raw_tables FROM history_violations WHERE raw_tables <> ['raw_transactions']
