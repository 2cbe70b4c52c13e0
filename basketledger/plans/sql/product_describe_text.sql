-- Count, distinct count, commonest name and its frequency of product names.
WITH c AS (SELECT prod_name, count(*) AS n FROM basket_lines WHERE prod_name IS NOT NULL GROUP BY prod_name)
SELECT CAST(sum(n) AS BIGINT) AS count, CAST(count(*) AS BIGINT) AS unique,
       (SELECT prod_name FROM c ORDER BY n DESC, prod_name LIMIT 1) AS top, CAST(max(n) AS BIGINT) AS freq
FROM c
