-- Five most common ordered brand pairs by line position within a basket.
WITH enriched AS (
    SELECT l.line_seq, DATE '1899-12-30' + l.date_serial AS sale_date, l.card, l.txn, l.prod_name, l.qty, l.tot_sales,
           s.lifestage, s.tier, CASE nullif(regexp_extract(l.prod_name, '\S+', 0), '') WHEN 'Red' THEN 'RRD' WHEN 'Natural' THEN 'NCC' WHEN 'Grain' THEN 'GrainWaves' WHEN 'GrnWves' THEN 'GrainWaves' WHEN 'Snbts' THEN 'Sunbites' WHEN 'WW' THEN 'Woolworths' WHEN 'Infzns' THEN 'Infuzions' WHEN 'Smith' THEN 'Smiths' ELSE nullif(regexp_extract(l.prod_name, '\S+', 0), '') END AS brand,
           TRY_CAST(nullif(regexp_extract(l.prod_name, '[0-9]+', 0), '') AS INTEGER) AS pack_size,
           CASE WHEN l.qty <> 0 THEN CAST(l.tot_sales AS DOUBLE) / l.qty END AS unit_price
    FROM basket_lines l LEFT JOIN loyalty_segments s ON s.card = l.card
),
b AS (SELECT txn, line_seq, brand FROM enriched WHERE brand IS NOT NULL),
pairs AS (
    SELECT x.brand AS brand1, y.brand AS brand2, CAST(count(*) AS BIGINT) AS pair_count
    FROM b x JOIN b y ON x.txn = y.txn AND x.line_seq < y.line_seq
    GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY pair_count DESC, brand1, brand2) AS INTEGER) AS rank, brand1, brand2, pair_count,
       pair_count / (SELECT count(*) FROM b) AS support
FROM pairs ORDER BY rank LIMIT 5
