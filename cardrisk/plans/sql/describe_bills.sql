SELECT 'BILL_AMT1' AS feature, CAST(count(BILL_AMT1) AS BIGINT) AS n, avg(CAST(BILL_AMT1 AS DOUBLE)) AS mean,
       stddev_samp(CAST(BILL_AMT1 AS DOUBLE)) AS stddev, CAST(min(BILL_AMT1) AS DOUBLE) AS min, CAST(max(BILL_AMT1) AS DOUBLE) AS max
FROM card_clients
UNION ALL
SELECT 'BILL_AMT2' AS feature, CAST(count(BILL_AMT2) AS BIGINT) AS n, avg(CAST(BILL_AMT2 AS DOUBLE)) AS mean,
       stddev_samp(CAST(BILL_AMT2 AS DOUBLE)) AS stddev, CAST(min(BILL_AMT2) AS DOUBLE) AS min, CAST(max(BILL_AMT2) AS DOUBLE) AS max
FROM card_clients
UNION ALL
SELECT 'BILL_AMT3' AS feature, CAST(count(BILL_AMT3) AS BIGINT) AS n, avg(CAST(BILL_AMT3 AS DOUBLE)) AS mean,
       stddev_samp(CAST(BILL_AMT3 AS DOUBLE)) AS stddev, CAST(min(BILL_AMT3) AS DOUBLE) AS min, CAST(max(BILL_AMT3) AS DOUBLE) AS max
FROM card_clients
UNION ALL
SELECT 'BILL_AMT4' AS feature, CAST(count(BILL_AMT4) AS BIGINT) AS n, avg(CAST(BILL_AMT4 AS DOUBLE)) AS mean,
       stddev_samp(CAST(BILL_AMT4 AS DOUBLE)) AS stddev, CAST(min(BILL_AMT4) AS DOUBLE) AS min, CAST(max(BILL_AMT4) AS DOUBLE) AS max
FROM card_clients
UNION ALL
SELECT 'BILL_AMT5' AS feature, CAST(count(BILL_AMT5) AS BIGINT) AS n, avg(CAST(BILL_AMT5 AS DOUBLE)) AS mean,
       stddev_samp(CAST(BILL_AMT5 AS DOUBLE)) AS stddev, CAST(min(BILL_AMT5) AS DOUBLE) AS min, CAST(max(BILL_AMT5) AS DOUBLE) AS max
FROM card_clients
UNION ALL
SELECT 'BILL_AMT6' AS feature, CAST(count(BILL_AMT6) AS BIGINT) AS n, avg(CAST(BILL_AMT6 AS DOUBLE)) AS mean,
       stddev_samp(CAST(BILL_AMT6 AS DOUBLE)) AS stddev, CAST(min(BILL_AMT6) AS DOUBLE) AS min, CAST(max(BILL_AMT6) AS DOUBLE) AS max
FROM card_clients
