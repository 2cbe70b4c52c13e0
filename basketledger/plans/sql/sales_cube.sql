-- Sales measures for every subset of store, month, life stage and tier.
WITH rows AS (
    SELECT l.*, CAST(date_trunc('month', DATE '1899-12-30' + date_serial) AS DATE) AS month, s.lifestage, s.tier
    FROM basket_lines l LEFT JOIN loyalty_segments s ON s.card = l.card
)
SELECT concat_ws(',', CASE WHEN grouping(store_nbr) = 0 THEN 'store_nbr' END, CASE WHEN grouping(month) = 0 THEN 'month' END,
                 CASE WHEN grouping(lifestage) = 0 THEN 'lifestage' END, CASE WHEN grouping(tier) = 0 THEN 'tier' END) AS level,
       store_nbr, month, lifestage, tier, count(*) AS lines, count(DISTINCT txn) AS baskets, CAST(sum(qty) AS BIGINT) AS units,
       coalesce(sum(tot_sales), 0) AS sales, count(DISTINCT card) AS customers
FROM rows
GROUP BY CUBE (store_nbr, month, lifestage, tier)
