-- Each raw name, city and country with its title-cased form.
-- uses: raw_text_values
SELECT value AS raw_name,
       array_to_string(list_transform(string_split(lower(trim(value, ' ')), ' '),
                                      lambda word: upper(word[1]) || word[2:]), ' ') AS proper
FROM (SELECT DISTINCT value FROM raw_text_values
      WHERE column_name IN ('full_name', 'merchant_name', 'city', 'country'))
