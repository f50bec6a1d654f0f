WITH long AS (
  SELECT 4 AS month_no, Y, CAST(LIMIT_BAL AS DOUBLE) AS lim, CAST(BILL_AMT6 AS DOUBLE) AS bill FROM card_clients
  UNION ALL SELECT 5 AS month_no, Y, CAST(LIMIT_BAL AS DOUBLE) AS lim, CAST(BILL_AMT5 AS DOUBLE) AS bill FROM card_clients
  UNION ALL SELECT 6 AS month_no, Y, CAST(LIMIT_BAL AS DOUBLE) AS lim, CAST(BILL_AMT4 AS DOUBLE) AS bill FROM card_clients
  UNION ALL SELECT 7 AS month_no, Y, CAST(LIMIT_BAL AS DOUBLE) AS lim, CAST(BILL_AMT3 AS DOUBLE) AS bill FROM card_clients
  UNION ALL SELECT 8 AS month_no, Y, CAST(LIMIT_BAL AS DOUBLE) AS lim, CAST(BILL_AMT2 AS DOUBLE) AS bill FROM card_clients
  UNION ALL SELECT 9 AS month_no, Y, CAST(LIMIT_BAL AS DOUBLE) AS lim, CAST(BILL_AMT1 AS DOUBLE) AS bill FROM card_clients
)
SELECT CAST(month_no AS INTEGER) AS month_no, Y AS y, CAST(count(*) AS BIGINT) AS n,
       avg(bill / lim) AS avg_utilization,
       avg(CASE WHEN bill > lim THEN 1.0 ELSE 0.0 END) AS share_over_limit
FROM long
WHERE Y IS NOT NULL AND lim > 0 AND bill IS NOT NULL
GROUP BY month_no, Y
