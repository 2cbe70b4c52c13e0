-- Ten brands with the largest target share over overall share.
WITH enriched AS (
    SELECT l.line_seq, DATE '1899-12-30' + l.date_serial AS sale_date, l.card, l.txn, l.prod_name, l.qty, l.tot_sales,
           s.lifestage, s.tier, CASE nullif(regexp_extract(l.prod_name, '\S+', 0), '') WHEN 'Red' THEN 'RRD' WHEN 'Natural' THEN 'NCC' WHEN 'Grain' THEN 'GrainWaves' WHEN 'GrnWves' THEN 'GrainWaves' WHEN 'Snbts' THEN 'Sunbites' WHEN 'WW' THEN 'Woolworths' WHEN 'Infzns' THEN 'Infuzions' WHEN 'Smith' THEN 'Smiths' ELSE nullif(regexp_extract(l.prod_name, '\S+', 0), '') END AS brand,
           TRY_CAST(nullif(regexp_extract(l.prod_name, '[0-9]+', 0), '') AS INTEGER) AS pack_size,
           CASE WHEN l.qty <> 0 THEN CAST(l.tot_sales AS DOUBLE) / l.qty END AS unit_price
    FROM basket_lines l LEFT JOIN loyalty_segments s ON s.card = l.card
),
shares AS (
    SELECT brand, CAST(count(*) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE coalesce((lifestage = 'YOUNG SINGLES/COUPLES' AND tier = 'Mainstream'), false)) AS BIGINT) AS target_lines
    FROM enriched WHERE brand IS NOT NULL GROUP BY brand
),
a AS (
    SELECT brand, target_lines / (SELECT sum(target_lines) FROM shares) AS target_share,
           lines / (SELECT sum(lines) FROM shares) AS overall_share
    FROM shares WHERE target_lines > 0
)
SELECT CAST(row_number() OVER (ORDER BY target_share - overall_share DESC, brand) AS INTEGER) AS rank,
       brand, target_share, overall_share, target_share - overall_share AS affinity
FROM a ORDER BY rank LIMIT 10
