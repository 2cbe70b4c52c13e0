-- Arrears of each purchase month's contracts at every month end.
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
ends AS (
    SELECT last_day(CAST(d AS DATE)) AS month_end FROM range(DATE '2018-01-01', DATE '2020-05-01', INTERVAL 1 MONTH) AS t(d)
),
balance AS (
    SELECT CAST(date_trunc('month', c.date_purch) AS DATE) AS purchase_month, e.month_end,
           CAST(c.inst AS BIGINT) * least(c.qu_inst, 1 + 12 * (year(e.month_end) - year(c.date_purch)) + month(e.month_end) - month(c.date_purch)) AS due,
           coalesce(sum(p.payment), 0) AS paid
    FROM contracts c
    JOIN ends e ON e.month_end >= date_trunc('month', c.date_purch)
    LEFT JOIN credit_payments p ON p.merchant_id = c.merchant_id AND p.contract_number = c.contract_number
     AND p.date_payment <= e.month_end
    WHERE c.qu_inst >= 1 AND c.inst IS NOT NULL
    GROUP BY c.merchant_id, c.contract_number, c.date_purch, c.inst, c.qu_inst, e.month_end
)
SELECT purchase_month, month_end, count(*) AS contracts, CAST(sum(due) AS BIGINT) AS due, CAST(sum(paid) AS BIGINT) AS paid,
       CAST(sum(greatest(due - paid, 0)) AS BIGINT) AS arrears, count(*) FILTER (WHERE due > paid) AS in_arrears,
       CASE WHEN sum(due) <> 0 THEN sum(paid) / sum(due) END AS collected
FROM balance
GROUP BY purchase_month, month_end
