-- The header state and line counts of each partner file.
-- uses: partner_lines
WITH marked AS (SELECT *, line_no > 1 AND trim(content, ' ') <> '' AS is_data FROM partner_lines)
SELECT file_name,
       CASE WHEN bool_or(line_no = 1 AND content = agreed_header) THEN 'OK'
            WHEN bool_or(line_no = 1 AND list_sort(split(content, ',')) = list_sort(split(agreed_header, ',')))
            THEN 'REORDERED' ELSE 'INVALID' END AS header_status,
       count(*) FILTER (is_data) AS data_lines, count(*) FILTER (line_no > 1 AND NOT is_data) AS blank_lines,
       count(*) FILTER (is_data AND len(fields) < 11) AS short_lines,
       count(*) FILTER (is_data AND len(fields) > 11) AS long_lines,
       data_lines - count(DISTINCT content) FILTER (is_data) AS repeated_lines
FROM marked GROUP BY file_name
