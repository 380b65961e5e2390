-- Lines of each word list with their 0-based position.
SELECT list_name, CAST(row_number() OVER (PARTITION BY list_name ORDER BY line_id) - 1 AS BIGINT) AS ordinal, line
FROM name_lines
