WITH long AS (
  SELECT 4 AS month_no, Y, CAST(BILL_AMT6 AS DOUBLE) AS bill, CAST(PAY_AMT5 AS DOUBLE) AS pay FROM card_clients
  UNION ALL SELECT 5 AS month_no, Y, CAST(BILL_AMT5 AS DOUBLE) AS bill, CAST(PAY_AMT4 AS DOUBLE) AS pay FROM card_clients
  UNION ALL SELECT 6 AS month_no, Y, CAST(BILL_AMT4 AS DOUBLE) AS bill, CAST(PAY_AMT3 AS DOUBLE) AS pay FROM card_clients
  UNION ALL SELECT 7 AS month_no, Y, CAST(BILL_AMT3 AS DOUBLE) AS bill, CAST(PAY_AMT2 AS DOUBLE) AS pay FROM card_clients
  UNION ALL SELECT 8 AS month_no, Y, CAST(BILL_AMT2 AS DOUBLE) AS bill, CAST(PAY_AMT1 AS DOUBLE) AS pay FROM card_clients
)
SELECT CAST(month_no AS INTEGER) AS month_no, Y AS y, CAST(count(*) AS BIGINT) AS n,
       avg(least(pay / bill, 1.0)) AS avg_coverage,
       avg(CASE WHEN pay >= bill THEN 1.0 ELSE 0.0 END) AS share_paid_in_full
FROM long
WHERE Y IS NOT NULL AND bill > 0 AND pay IS NOT NULL
GROUP BY month_no, Y
