-- Non-salsa lines per brand after alias words are mapped.
SELECT CASE nullif(regexp_extract(prod_name, '\S+', 0), '') WHEN 'Red' THEN 'RRD' WHEN 'Natural' THEN 'NCC' WHEN 'Grain' THEN 'GrainWaves' WHEN 'GrnWves' THEN 'GrainWaves' WHEN 'Snbts' THEN 'Sunbites' WHEN 'WW' THEN 'Woolworths' WHEN 'Infzns' THEN 'Infuzions' WHEN 'Smith' THEN 'Smiths' ELSE nullif(regexp_extract(prod_name, '\S+', 0), '') END AS brand, CAST(count(*) AS BIGINT) AS lines FROM basket_lines WHERE NOT coalesce(lower(prod_name) LIKE '%salsa%', false) GROUP BY 1
