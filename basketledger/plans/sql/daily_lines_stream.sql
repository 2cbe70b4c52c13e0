-- Lines and distinct baskets per sale day over all till lines.
SELECT DATE '1899-12-30' + date_serial AS sale_date, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT txn) AS BIGINT) AS baskets
FROM basket_lines WHERE date_serial IS NOT NULL GROUP BY date_serial
