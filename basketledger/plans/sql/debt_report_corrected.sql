-- Debt-ageing report with any term, every payment up to the reporting day and floored debt.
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
),
months AS (
    SELECT b.merchant_id, b.contract_number, CAST(date_trunc('month', b.date_purch) + to_months(k) AS DATE) AS due
    FROM (SELECT *, unnest(generate_series(0, qu_inst - 1)) AS k FROM balance) b
),
missed AS (
    SELECT m.merchant_id, m.contract_number, count(*) AS missed_months
    FROM months m
    WHERE m.due BETWEEN DATE '2018-01-01' AND DATE '2020-04-30'
      AND NOT EXISTS (SELECT 1 FROM credit_payments p
                      WHERE p.merchant_id = m.merchant_id AND p.contract_number = m.contract_number
                        AND p.date_payment >= m.due AND p.date_payment < m.due + INTERVAL 1 MONTH)
    GROUP BY m.merchant_id, m.contract_number
),
exposure AS (
    SELECT CASE WHEN b.e >= b.qu_inst THEN 'Finished' ELSE 'Unfinished' END AS period,
           CASE WHEN greatest(b.due - b.paid, 0) > 0 THEN 'Debt Remaining' ELSE 'No Debt Remaining' END AS debt_status,
           b.total, b.due, b.paid AS total_paid, coalesce(ms.missed_months, 0) AS missed_months,
           greatest(b.due - b.paid, 0) AS debt, b.total - b.due AS future
    FROM balance b LEFT JOIN missed ms USING (merchant_id, contract_number)
)
SELECT period, debt_status,
       CAST(sum(total) AS BIGINT) AS total, CAST(sum(due) AS BIGINT) AS due,
       CAST(sum(total_paid) AS BIGINT) AS paid, CAST(count(*) AS BIGINT) AS contracts,
       CAST(sum(debt) AS BIGINT) AS debt, CAST(sum(future) AS BIGINT) AS future,
       CAST(count(*) FILTER (WHERE missed_months = 0) AS BIGINT) AS count_0,
       CAST(count(*) FILTER (WHERE missed_months = 1) AS BIGINT) AS count_1,
       CAST(count(*) FILTER (WHERE missed_months = 2) AS BIGINT) AS count_2,
       CAST(count(*) FILTER (WHERE missed_months = 3) AS BIGINT) AS count_3,
       CAST(count(*) FILTER (WHERE missed_months >= 4) AS BIGINT) AS count_4plus,
       CAST(sum(CASE WHEN missed_months = 0 THEN debt ELSE 0 END) AS BIGINT) AS debt_0,
       CAST(sum(CASE WHEN missed_months = 1 THEN debt ELSE 0 END) AS BIGINT) AS debt_1,
       CAST(sum(CASE WHEN missed_months = 2 THEN debt ELSE 0 END) AS BIGINT) AS debt_2,
       CAST(sum(CASE WHEN missed_months = 3 THEN debt ELSE 0 END) AS BIGINT) AS debt_3,
       CAST(sum(CASE WHEN missed_months >= 4 THEN debt ELSE 0 END) AS BIGINT) AS debt_4plus
FROM exposure
GROUP BY period, debt_status
ORDER BY period, debt_status
