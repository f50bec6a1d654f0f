SELECT CAST(count(*) AS BIGINT) AS n_rows
FROM card_clients
WHERE ID IS NULL AND LIMIT_BAL IS NULL AND SEX IS NULL AND EDUCATION IS NULL AND MARRIAGE IS NULL
  AND AGE IS NULL AND PAY_0 IS NULL AND PAY_2 IS NULL AND PAY_3 IS NULL AND PAY_4 IS NULL
  AND PAY_5 IS NULL AND PAY_6 IS NULL AND BILL_AMT1 IS NULL AND BILL_AMT2 IS NULL
  AND BILL_AMT3 IS NULL AND BILL_AMT4 IS NULL AND BILL_AMT5 IS NULL AND BILL_AMT6 IS NULL
  AND PAY_AMT1 IS NULL AND PAY_AMT2 IS NULL AND PAY_AMT3 IS NULL AND PAY_AMT4 IS NULL
  AND PAY_AMT5 IS NULL AND PAY_AMT6 IS NULL AND Y IS NULL
