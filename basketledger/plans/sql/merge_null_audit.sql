-- Missing values per enriched column.
WITH enriched AS (
    SELECT l.line_seq, DATE '1899-12-30' + l.date_serial AS sale_date, l.card, l.txn, l.prod_name, l.qty, l.tot_sales,
           s.lifestage, s.tier, CASE nullif(regexp_extract(l.prod_name, '\S+', 0), '') WHEN 'Red' THEN 'RRD' WHEN 'Natural' THEN 'NCC' WHEN 'Grain' THEN 'GrainWaves' WHEN 'GrnWves' THEN 'GrainWaves' WHEN 'Snbts' THEN 'Sunbites' WHEN 'WW' THEN 'Woolworths' WHEN 'Infzns' THEN 'Infuzions' WHEN 'Smith' THEN 'Smiths' ELSE nullif(regexp_extract(l.prod_name, '\S+', 0), '') END AS brand,
           TRY_CAST(nullif(regexp_extract(l.prod_name, '[0-9]+', 0), '') AS INTEGER) AS pack_size,
           CASE WHEN l.qty <> 0 THEN CAST(l.tot_sales AS DOUBLE) / l.qty END AS unit_price
    FROM basket_lines l LEFT JOIN loyalty_segments s ON s.card = l.card
)
SELECT 'line_seq' AS column_name, CAST(count(*) FILTER (WHERE line_seq IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM enriched
UNION ALL
SELECT 'sale_date' AS column_name, CAST(count(*) FILTER (WHERE sale_date IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM enriched
UNION ALL
SELECT 'card' AS column_name, CAST(count(*) FILTER (WHERE card IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM enriched
UNION ALL
SELECT 'txn' AS column_name, CAST(count(*) FILTER (WHERE txn IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM enriched
UNION ALL
SELECT 'prod_name' AS column_name, CAST(count(*) FILTER (WHERE prod_name IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM enriched
UNION ALL
SELECT 'qty' AS column_name, CAST(count(*) FILTER (WHERE qty IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM enriched
UNION ALL
SELECT 'tot_sales' AS column_name, CAST(count(*) FILTER (WHERE tot_sales IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM enriched
UNION ALL
SELECT 'lifestage' AS column_name, CAST(count(*) FILTER (WHERE lifestage IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM enriched
UNION ALL
SELECT 'tier' AS column_name, CAST(count(*) FILTER (WHERE tier IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM enriched
UNION ALL
SELECT 'brand' AS column_name, CAST(count(*) FILTER (WHERE brand IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM enriched
UNION ALL
SELECT 'pack_size' AS column_name, CAST(count(*) FILTER (WHERE pack_size IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM enriched
UNION ALL
SELECT 'unit_price' AS column_name, CAST(count(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM enriched
