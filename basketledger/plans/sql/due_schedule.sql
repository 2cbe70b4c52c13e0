-- Due months of six- and twelve-month contracts from the purchase month.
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
register AS (
    SELECT CAST(merchant_id AS VARCHAR) || '-' || CAST(contract_number AS VARCHAR) AS code,
           merchant_id, contract_number, qu_inst, inst, date_purch
    FROM contracts
),
schedule AS (
    SELECT r.*, CAST(date_trunc('month', r.date_purch) + to_months(t.k) AS DATE) AS due_date
    FROM register r, range(0, 12) AS t(k)
    WHERE r.qu_inst IN (6, 12) AND r.date_purch IS NOT NULL AND t.k < r.qu_inst
)
SELECT * FROM schedule
