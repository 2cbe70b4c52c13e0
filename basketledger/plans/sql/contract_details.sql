-- Contract header with dimension names and instalments due by the reporting month.
WITH contract_rows AS (
    SELECT contract_number, client_id, phone_id, color_id, merchant_id, price, date_purch, qu_inst, inst,
           count(*) AS copies
    FROM credit_contracts
    GROUP BY ALL
),
keyed AS (
    SELECT *, count(*) OVER (PARTITION BY merchant_id, contract_number) AS variants FROM contract_rows
),
contracts AS (
    SELECT contract_number, client_id, phone_id, color_id, merchant_id, price, date_purch, qu_inst, inst
    FROM keyed
    WHERE variants = 1
      AND contract_number IS NOT NULL AND client_id IS NOT NULL AND phone_id IS NOT NULL
      AND color_id IS NOT NULL AND merchant_id IS NOT NULL AND qu_inst IS NOT NULL
),
c AS (SELECT *, CASE WHEN date_purch IS NULL THEN NULL WHEN (12 * (year(DATE '2020-04-30') - year(date_purch)) + month(DATE '2020-04-30') - month(date_purch)) >= qu_inst THEN qu_inst ELSE (12 * (year(DATE '2020-04-30') - year(date_purch)) + month(DATE '2020-04-30') - month(date_purch)) + 1 END AS n FROM contracts)
SELECT c.merchant_id, c.contract_number, m.merchant_name, b.client_name, hb.brand_name, h.phone_name, col.color_name,
       c.qu_inst, c.inst, c.date_purch, CAST(c.n AS INTEGER) AS due_count, CAST(c.inst AS BIGINT) * c.n AS due_amount
FROM c
JOIN merchants m ON m.merchant_id = c.merchant_id
JOIN contract_buyers b ON b.client_id = c.client_id
JOIN handsets h ON h.phone_id = c.phone_id
JOIN handset_brands hb ON hb.brand_id = h.brand_id
JOIN handset_colours col ON col.color_id = c.color_id
