-- Non-salsa lines per brand word as written.
SELECT nullif(regexp_extract(prod_name, '\S+', 0), '') AS brand, CAST(count(*) AS BIGINT) AS lines FROM basket_lines WHERE NOT coalesce(lower(prod_name) LIKE '%salsa%', false) GROUP BY 1
