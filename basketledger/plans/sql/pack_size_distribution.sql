-- Non-salsa lines per pack size read from the product name.
SELECT TRY_CAST(nullif(regexp_extract(prod_name, '[0-9]+', 0), '') AS INTEGER) AS pack_size, CAST(count(*) AS BIGINT) AS lines FROM basket_lines WHERE NOT coalesce(lower(prod_name) LIKE '%salsa%', false) GROUP BY 1
