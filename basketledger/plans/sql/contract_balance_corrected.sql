-- Balance with payments up to the reporting day and arrears floored at zero.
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
valid AS (
    SELECT *, (12 * (year(DATE '2020-04-30') - year(date_purch)) + month(DATE '2020-04-30') - month(date_purch)) AS e FROM contracts WHERE qu_inst >= 1 AND date_purch IS NOT NULL AND inst IS NOT NULL
),
paid AS (
    SELECT v.merchant_id, v.contract_number, CAST(coalesce(sum(p.payment), 0) AS BIGINT) AS paid
    FROM valid v
    LEFT JOIN credit_payments p ON p.merchant_id = v.merchant_id AND p.contract_number = v.contract_number
     AND p.date_payment <= DATE '2020-04-30'
    GROUP BY v.merchant_id, v.contract_number
),
balance AS (
    SELECT v.*, pd.paid,
           CAST(v.inst AS BIGINT) * v.qu_inst AS total,
           CAST(v.inst AS BIGINT) * least(greatest(v.e + 1, 0), v.qu_inst) AS due
    FROM valid v JOIN paid pd USING (merchant_id, contract_number)
)
SELECT merchant_id, contract_number, total, due, paid, total - paid AS remaining,
       greatest(due - paid, 0) AS arrears
FROM balance
