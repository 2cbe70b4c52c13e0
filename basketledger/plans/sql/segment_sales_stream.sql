-- Sales and lines per segment over all till lines.
SELECT s.lifestage, s.tier, CAST(coalesce(sum(l.tot_sales), 0) AS DECIMAL(22,2)) AS sales, CAST(count(*) AS BIGINT) AS lines
FROM basket_lines l JOIN loyalty_segments s ON s.card = l.card
WHERE s.lifestage IS NOT NULL AND s.tier IS NOT NULL
GROUP BY s.lifestage, s.tier
