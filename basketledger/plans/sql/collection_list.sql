-- Buyers with instalments that their payments, applied to the oldest first, don't cover by 2020-04-30.
WITH contract_rows AS (
    SELECT DISTINCT contract_number, client_id, phone_id, color_id, merchant_id, price, date_purch, qu_inst, inst
    FROM credit_contracts
),
contracts AS (
    SELECT * FROM contract_rows
    QUALIFY count(*) OVER (PARTITION BY merchant_id, contract_number) = 1
),
balance AS (
    SELECT c.client_id, c.merchant_id, c.contract_number, c.inst, c.date_purch,
           least(c.qu_inst, 1 + datediff('month', c.date_purch, DATE '2020-04-30')) AS begun,
           list(p.payment ORDER BY p.date_payment) FILTER (WHERE p.payment IS NOT NULL) AS amounts,
           coalesce(sum(p.payment), 0) AS paid
    FROM contracts c
    LEFT JOIN credit_payments p ON p.merchant_id = c.merchant_id AND p.contract_number = c.contract_number
     AND p.date_payment <= DATE '2020-04-30'
    WHERE c.qu_inst >= 1 AND c.inst > 0 AND c.date_purch IS NOT NULL
    GROUP BY ALL
),
behind AS (
    SELECT *, CAST(paid // inst AS BIGINT) AS covered, begun * inst - paid AS arrears FROM balance WHERE begun * inst > paid
)
SELECT b.client_id, any_value(n.client_name) AS client_name, count(*) AS contracts,
       CAST(sum(begun - covered) AS BIGINT) AS instalments,
       CAST(min(date_trunc('month', date_purch) + to_months(CAST(covered AS INTEGER))) AS DATE) AS overdue_since,
       CAST(sum(arrears) AS BIGINT) AS arrears
FROM behind b LEFT JOIN contract_buyers n ON n.client_id = b.client_id
GROUP BY b.client_id
