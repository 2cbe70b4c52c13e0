-- Brands bought on a card's next shopping day after each brand.
WITH words AS (
    SELECT card, date_serial, nullif(regexp_extract(prod_name, '\S+', 0), '') AS word FROM basket_lines
),
bought AS (
    SELECT DISTINCT card, date_serial AS day, CASE word WHEN 'Red' THEN 'RRD' WHEN 'Natural' THEN 'NCC' WHEN 'Grain' THEN 'GrainWaves' WHEN 'GrnWves' THEN 'GrainWaves'
                WHEN 'Snbts' THEN 'Sunbites' WHEN 'WW' THEN 'Woolworths' WHEN 'Infzns' THEN 'Infuzions' WHEN 'Smith' THEN 'Smiths' ELSE word END AS brand
    FROM words WHERE card IS NOT NULL AND date_serial IS NOT NULL AND word IS NOT NULL
),
trips AS (
    SELECT card, day, lead(day) OVER (PARTITION BY card ORDER BY day) AS next_day FROM (SELECT DISTINCT card, day FROM bought)
),
going_on AS (SELECT * FROM trips WHERE next_day IS NOT NULL),
from_trips AS (SELECT brand AS from_brand, count(*) AS trips FROM going_on JOIN bought USING (card, day) GROUP BY brand),
usual AS (
    SELECT b.brand AS to_brand, count(*) / (SELECT count(*) FROM going_on) AS share
    FROM going_on g JOIN bought b ON b.card = g.card AND b.day = g.next_day GROUP BY b.brand
),
pairs AS (
    SELECT a.brand AS from_brand, b.brand AS to_brand, count(*) AS followed
    FROM going_on g JOIN bought a ON a.card = g.card AND a.day = g.day JOIN bought b ON b.card = g.card AND b.day = g.next_day
    GROUP BY a.brand, b.brand
)
SELECT from_brand, to_brand, trips, followed, followed / trips AS share, followed / trips / usual.share AS lift
FROM pairs JOIN from_trips USING (from_brand) JOIN usual USING (to_brand)
