-- Payment rows whose contract key has no contract row.
SELECT p.merchant_id, p.contract_number, p.date_payment, p.payment
FROM credit_payments p
WHERE NOT EXISTS (SELECT 1 FROM credit_contracts c
                  WHERE c.merchant_id = p.merchant_id AND c.contract_number = p.contract_number)
