-- Baskets per number of distinct brands.
WITH enriched AS (
    SELECT l.line_seq, DATE '1899-12-30' + l.date_serial AS sale_date, l.card, l.txn, l.prod_name, l.qty, l.tot_sales,
           s.lifestage, s.tier, CASE nullif(regexp_extract(l.prod_name, '\S+', 0), '') WHEN 'Red' THEN 'RRD' WHEN 'Natural' THEN 'NCC' WHEN 'Grain' THEN 'GrainWaves' WHEN 'GrnWves' THEN 'GrainWaves' WHEN 'Snbts' THEN 'Sunbites' WHEN 'WW' THEN 'Woolworths' WHEN 'Infzns' THEN 'Infuzions' WHEN 'Smith' THEN 'Smiths' ELSE nullif(regexp_extract(l.prod_name, '\S+', 0), '') END AS brand,
           TRY_CAST(nullif(regexp_extract(l.prod_name, '[0-9]+', 0), '') AS INTEGER) AS pack_size,
           CASE WHEN l.qty <> 0 THEN CAST(l.tot_sales AS DOUBLE) / l.qty END AS unit_price
    FROM basket_lines l LEFT JOIN loyalty_segments s ON s.card = l.card
)
SELECT brands, CAST(count(*) AS BIGINT) AS baskets
FROM (SELECT txn, CAST(count(DISTINCT brand) AS BIGINT) AS brands FROM enriched GROUP BY txn)
GROUP BY brands
