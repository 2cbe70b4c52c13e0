-- Distinct contract keys bought between the start day and the reporting day.
SELECT CAST(count(*) AS BIGINT) AS contract_count
FROM (SELECT DISTINCT merchant_id, contract_number FROM credit_contracts
      WHERE date_purch BETWEEN DATE '2018-01-01' AND DATE '2020-04-30')
