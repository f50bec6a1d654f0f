SELECT ID, Y, CAST(month_no AS INTEGER) AS month_no, status, bill_amt, pay_amt
FROM (
  SELECT ID, Y, 4 AS month_no, PAY_6 AS status, BILL_AMT6 AS bill_amt, PAY_AMT6 AS pay_amt FROM card_clients
  UNION ALL SELECT ID, Y, 5 AS month_no, PAY_5 AS status, BILL_AMT5 AS bill_amt, PAY_AMT5 AS pay_amt FROM card_clients
  UNION ALL SELECT ID, Y, 6 AS month_no, PAY_4 AS status, BILL_AMT4 AS bill_amt, PAY_AMT4 AS pay_amt FROM card_clients
  UNION ALL SELECT ID, Y, 7 AS month_no, PAY_3 AS status, BILL_AMT3 AS bill_amt, PAY_AMT3 AS pay_amt FROM card_clients
  UNION ALL SELECT ID, Y, 8 AS month_no, PAY_2 AS status, BILL_AMT2 AS bill_amt, PAY_AMT2 AS pay_amt FROM card_clients
  UNION ALL SELECT ID, Y, 9 AS month_no, PAY_0 AS status, BILL_AMT1 AS bill_amt, PAY_AMT1 AS pay_amt FROM card_clients
)
