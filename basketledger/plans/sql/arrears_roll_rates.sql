-- Moves of contracts between arrears buckets from each month end to the next.
WITH contract_rows AS (
    SELECT DISTINCT contract_number, client_id, phone_id, color_id, merchant_id, price, date_purch, qu_inst, inst
    FROM credit_contracts
),
contracts AS (
    SELECT * FROM contract_rows
    QUALIFY count(*) OVER (PARTITION BY merchant_id, contract_number) = 1
),
ends AS (
    SELECT last_day(CAST(d AS DATE)) AS day FROM range(DATE '2018-01-01', DATE '2020-05-01', INTERVAL 1 MONTH) AS t(d)
),
balance AS (
    SELECT c.merchant_id, c.contract_number, c.inst, c.qu_inst, e.day,
           CAST(c.inst AS BIGINT) * least(c.qu_inst, 1 + datediff('month', c.date_purch, e.day)) AS due,
           coalesce((SELECT sum(p.payment) FROM credit_payments p
                     WHERE p.merchant_id = c.merchant_id AND p.contract_number = c.contract_number AND p.date_payment <= e.day), 0) AS paid
    FROM contracts c JOIN ends e ON e.day >= c.date_purch
    WHERE c.qu_inst >= 1 AND c.inst > 0
),
staged AS (
    SELECT *, greatest(due - paid, 0) AS arrears,
           least(4, (greatest(due - paid, 0) + inst - 1) // inst) AS bucket
    FROM balance
),
moves AS (
    SELECT a.day AS month_end, CAST(a.bucket AS INTEGER) AS from_bucket, CAST(b.bucket AS INTEGER) AS to_bucket,
           count(*) AS contracts, CAST(sum(a.arrears) AS BIGINT) AS arrears
    FROM staged a
    JOIN staged b ON b.merchant_id = a.merchant_id AND b.contract_number = a.contract_number AND b.day = last_day(a.day + 1)
    WHERE a.inst * a.qu_inst > a.paid
    GROUP BY ALL
)
SELECT *, contracts / sum(contracts) OVER (PARTITION BY month_end, from_bucket) AS rate FROM moves
