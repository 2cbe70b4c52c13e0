-- The brand to offer each card by rules between two brands that share at least 0.0001 of all baskets.
WITH enriched AS (
    SELECT l.line_seq, DATE '1899-12-30' + l.date_serial AS sale_date, l.card, l.txn, l.prod_name, l.qty, l.tot_sales,
           s.lifestage, s.tier, CASE nullif(regexp_extract(l.prod_name, '\S+', 0), '') WHEN 'Red' THEN 'RRD' WHEN 'Natural' THEN 'NCC' WHEN 'Grain' THEN 'GrainWaves' WHEN 'GrnWves' THEN 'GrainWaves' WHEN 'Snbts' THEN 'Sunbites' WHEN 'WW' THEN 'Woolworths' WHEN 'Infzns' THEN 'Infuzions' WHEN 'Smith' THEN 'Smiths' ELSE nullif(regexp_extract(l.prod_name, '\S+', 0), '') END AS brand,
           TRY_CAST(nullif(regexp_extract(l.prod_name, '[0-9]+', 0), '') AS INTEGER) AS pack_size,
           CASE WHEN l.qty <> 0 THEN CAST(l.tot_sales AS DOUBLE) / l.qty END AS unit_price
    FROM basket_lines l LEFT JOIN loyalty_segments s ON s.card = l.card
),
total AS (SELECT count(DISTINCT txn) AS baskets FROM basket_lines),
sold AS (SELECT DISTINCT txn, brand FROM enriched WHERE brand IS NOT NULL),
singles AS (SELECT brand, count(*) / any_value(total.baskets) AS support FROM sold, total GROUP BY brand),
pairs AS (
    SELECT a.brand AS because_of, b.brand, count(*) / any_value(total.baskets) AS support
    FROM sold a JOIN sold b ON a.txn = b.txn AND a.brand <> b.brand, total
    GROUP BY a.brand, b.brand
),
rules AS (
    SELECT p.because_of, p.brand, p.support / a.support AS confidence
    FROM pairs p JOIN singles a ON a.brand = p.because_of JOIN singles c ON c.brand = p.brand
    WHERE p.support >= 0.0001 AND p.support / a.support / c.support >= 0.01
),
own AS (SELECT DISTINCT card, brand FROM enriched WHERE card IS NOT NULL AND brand IS NOT NULL)
SELECT o.card, r.brand, r.because_of, r.confidence
FROM own o JOIN rules r ON r.because_of = o.brand
WHERE NOT EXISTS (SELECT 1 FROM own x WHERE x.card = o.card AND x.brand = r.brand)
QUALIFY row_number() OVER (PARTITION BY o.card ORDER BY round(r.confidence, 9) DESC, r.brand, r.because_of) = 1
