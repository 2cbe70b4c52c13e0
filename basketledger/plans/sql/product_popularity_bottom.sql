-- The ten product names on the fewest till lines.
SELECT CAST(row_number() OVER (ORDER BY line_count, prod_name) AS INTEGER) AS rank, prod_name, line_count
FROM (SELECT prod_name, CAST(count(*) AS BIGINT) AS line_count FROM basket_lines WHERE prod_name IS NOT NULL GROUP BY prod_name)
ORDER BY rank LIMIT 10
