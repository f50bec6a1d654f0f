WITH long AS (
  SELECT 'status' AS measure, 4 AS month_no, Y, CAST(PAY_6 AS DOUBLE) AS x FROM card_clients
  UNION ALL SELECT 'bill_amt' AS measure, 4 AS month_no, Y, CAST(BILL_AMT6 AS DOUBLE) AS x FROM card_clients
  UNION ALL SELECT 'pay_amt' AS measure, 4 AS month_no, Y, CAST(PAY_AMT6 AS DOUBLE) AS x FROM card_clients
  UNION ALL SELECT 'status' AS measure, 5 AS month_no, Y, CAST(PAY_5 AS DOUBLE) AS x FROM card_clients
  UNION ALL SELECT 'bill_amt' AS measure, 5 AS month_no, Y, CAST(BILL_AMT5 AS DOUBLE) AS x FROM card_clients
  UNION ALL SELECT 'pay_amt' AS measure, 5 AS month_no, Y, CAST(PAY_AMT5 AS DOUBLE) AS x FROM card_clients
  UNION ALL SELECT 'status' AS measure, 6 AS month_no, Y, CAST(PAY_4 AS DOUBLE) AS x FROM card_clients
  UNION ALL SELECT 'bill_amt' AS measure, 6 AS month_no, Y, CAST(BILL_AMT4 AS DOUBLE) AS x FROM card_clients
  UNION ALL SELECT 'pay_amt' AS measure, 6 AS month_no, Y, CAST(PAY_AMT4 AS DOUBLE) AS x FROM card_clients
  UNION ALL SELECT 'status' AS measure, 7 AS month_no, Y, CAST(PAY_3 AS DOUBLE) AS x FROM card_clients
  UNION ALL SELECT 'bill_amt' AS measure, 7 AS month_no, Y, CAST(BILL_AMT3 AS DOUBLE) AS x FROM card_clients
  UNION ALL SELECT 'pay_amt' AS measure, 7 AS month_no, Y, CAST(PAY_AMT3 AS DOUBLE) AS x FROM card_clients
  UNION ALL SELECT 'status' AS measure, 8 AS month_no, Y, CAST(PAY_2 AS DOUBLE) AS x FROM card_clients
  UNION ALL SELECT 'bill_amt' AS measure, 8 AS month_no, Y, CAST(BILL_AMT2 AS DOUBLE) AS x FROM card_clients
  UNION ALL SELECT 'pay_amt' AS measure, 8 AS month_no, Y, CAST(PAY_AMT2 AS DOUBLE) AS x FROM card_clients
  UNION ALL SELECT 'status' AS measure, 9 AS month_no, Y, CAST(PAY_0 AS DOUBLE) AS x FROM card_clients
  UNION ALL SELECT 'bill_amt' AS measure, 9 AS month_no, Y, CAST(BILL_AMT1 AS DOUBLE) AS x FROM card_clients
  UNION ALL SELECT 'pay_amt' AS measure, 9 AS month_no, Y, CAST(PAY_AMT1 AS DOUBLE) AS x FROM card_clients
),
agg AS (SELECT measure, CAST(month_no AS INTEGER) AS month_no, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, stddev_samp(x) AS stddev
        FROM long GROUP BY measure, month_no)
SELECT a.measure, a.month_no, a.n, a.mean, a.stddev, a.mean - p.mean AS change
FROM agg a LEFT JOIN agg p ON p.measure = a.measure AND p.month_no = a.month_no - 1
