-- Total, paid (every payment, any date), remaining and arrears per contract.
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
)
SELECT c.merchant_id, c.contract_number,
       CAST(c.inst AS BIGINT) * c.qu_inst AS total,
       CAST(sum(p.payment) AS BIGINT) AS paid,
       CAST(CAST(c.inst AS BIGINT) * c.qu_inst - sum(p.payment) AS BIGINT) AS remaining,
       CAST(CAST(c.inst AS BIGINT) * (CASE WHEN c.date_purch IS NULL THEN NULL
            WHEN 12 * (year(DATE '2020-04-30') - year(c.date_purch)) + month(DATE '2020-04-30') - month(c.date_purch) >= c.qu_inst THEN c.qu_inst
            ELSE 12 * (year(DATE '2020-04-30') - year(c.date_purch)) + month(DATE '2020-04-30') - month(c.date_purch) + 1 END)
            - sum(p.payment) AS BIGINT) AS arrears
FROM contracts c
LEFT JOIN credit_payments p ON p.merchant_id = c.merchant_id AND p.contract_number = c.contract_number
GROUP BY c.merchant_id, c.contract_number, c.inst, c.qu_inst, c.date_purch
