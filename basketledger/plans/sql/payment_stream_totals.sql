-- Payment rows, amount and first and last day per contract key.
SELECT merchant_id, contract_number, CAST(count(*) AS BIGINT) AS payment_rows, CAST(sum(payment) AS BIGINT) AS paid,
       min(date_payment) AS first_payment, max(date_payment) AS last_payment
FROM credit_payments GROUP BY merchant_id, contract_number
