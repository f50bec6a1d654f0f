SELECT 'PAY_AMT1' AS feature, CAST(count(PAY_AMT1) AS BIGINT) AS n, avg(CAST(PAY_AMT1 AS DOUBLE)) AS mean,
       stddev_samp(CAST(PAY_AMT1 AS DOUBLE)) AS stddev, CAST(min(PAY_AMT1) AS DOUBLE) AS min, CAST(max(PAY_AMT1) AS DOUBLE) AS max
FROM card_clients
UNION ALL
SELECT 'PAY_AMT2' AS feature, CAST(count(PAY_AMT2) AS BIGINT) AS n, avg(CAST(PAY_AMT2 AS DOUBLE)) AS mean,
       stddev_samp(CAST(PAY_AMT2 AS DOUBLE)) AS stddev, CAST(min(PAY_AMT2) AS DOUBLE) AS min, CAST(max(PAY_AMT2) AS DOUBLE) AS max
FROM card_clients
UNION ALL
SELECT 'PAY_AMT3' AS feature, CAST(count(PAY_AMT3) AS BIGINT) AS n, avg(CAST(PAY_AMT3 AS DOUBLE)) AS mean,
       stddev_samp(CAST(PAY_AMT3 AS DOUBLE)) AS stddev, CAST(min(PAY_AMT3) AS DOUBLE) AS min, CAST(max(PAY_AMT3) AS DOUBLE) AS max
FROM card_clients
UNION ALL
SELECT 'PAY_AMT4' AS feature, CAST(count(PAY_AMT4) AS BIGINT) AS n, avg(CAST(PAY_AMT4 AS DOUBLE)) AS mean,
       stddev_samp(CAST(PAY_AMT4 AS DOUBLE)) AS stddev, CAST(min(PAY_AMT4) AS DOUBLE) AS min, CAST(max(PAY_AMT4) AS DOUBLE) AS max
FROM card_clients
UNION ALL
SELECT 'PAY_AMT5' AS feature, CAST(count(PAY_AMT5) AS BIGINT) AS n, avg(CAST(PAY_AMT5 AS DOUBLE)) AS mean,
       stddev_samp(CAST(PAY_AMT5 AS DOUBLE)) AS stddev, CAST(min(PAY_AMT5) AS DOUBLE) AS min, CAST(max(PAY_AMT5) AS DOUBLE) AS max
FROM card_clients
UNION ALL
SELECT 'PAY_AMT6' AS feature, CAST(count(PAY_AMT6) AS BIGINT) AS n, avg(CAST(PAY_AMT6 AS DOUBLE)) AS mean,
       stddev_samp(CAST(PAY_AMT6 AS DOUBLE)) AS stddev, CAST(min(PAY_AMT6) AS DOUBLE) AS min, CAST(max(PAY_AMT6) AS DOUBLE) AS max
FROM card_clients
