-- Cards of each segment that buy in the months after their first purchase.
WITH enriched AS (
    SELECT l.line_seq, DATE '1899-12-30' + l.date_serial AS sale_date, l.card, l.txn, l.prod_name, l.qty, l.tot_sales,
           s.lifestage, s.tier, CASE nullif(regexp_extract(l.prod_name, '\S+', 0), '') WHEN 'Red' THEN 'RRD' WHEN 'Natural' THEN 'NCC' WHEN 'Grain' THEN 'GrainWaves' WHEN 'GrnWves' THEN 'GrainWaves' WHEN 'Snbts' THEN 'Sunbites' WHEN 'WW' THEN 'Woolworths' WHEN 'Infzns' THEN 'Infuzions' WHEN 'Smith' THEN 'Smiths' ELSE nullif(regexp_extract(l.prod_name, '\S+', 0), '') END AS brand,
           TRY_CAST(nullif(regexp_extract(l.prod_name, '[0-9]+', 0), '') AS INTEGER) AS pack_size,
           CASE WHEN l.qty <> 0 THEN CAST(l.tot_sales AS DOUBLE) / l.qty END AS unit_price
    FROM basket_lines l LEFT JOIN loyalty_segments s ON s.card = l.card
),
bought AS (
    SELECT DISTINCT lifestage, tier, card, CAST(date_trunc('month', sale_date) AS DATE) AS sale_month
    FROM enriched
    WHERE sale_date BETWEEN DATE '2018-07-01' AND DATE '2019-06-30'
      AND card IS NOT NULL AND lifestage IS NOT NULL AND tier IS NOT NULL
),
firsts AS (SELECT *, min(sale_month) OVER (PARTITION BY card) AS first_month FROM bought),
sizes AS (SELECT lifestage, tier, first_month, count(DISTINCT card) AS cards FROM firsts GROUP BY ALL),
cohorts AS (SELECT *, unnest(range(0, datediff('month', first_month, DATE '2019-06-01') + 1)) AS month_no FROM sizes)
SELECT c.lifestage, c.tier, c.first_month, CAST(c.month_no AS INTEGER) AS month_no, c.cards, count(f.card) AS active,
       count(f.card) / c.cards AS retention
FROM cohorts c
LEFT JOIN firsts f ON f.lifestage = c.lifestage AND f.tier = c.tier AND f.first_month = c.first_month
 AND datediff('month', c.first_month, f.sale_month) = c.month_no
GROUP BY c.lifestage, c.tier, c.first_month, c.month_no, c.cards
