SELECT 'PAY_0' AS feature, CAST(count(PAY_0) AS BIGINT) AS n, avg(CAST(PAY_0 AS DOUBLE)) AS mean,
       stddev_samp(CAST(PAY_0 AS DOUBLE)) AS stddev, CAST(min(PAY_0) AS DOUBLE) AS min, CAST(max(PAY_0) AS DOUBLE) AS max
FROM card_clients
UNION ALL
SELECT 'PAY_2' AS feature, CAST(count(PAY_2) AS BIGINT) AS n, avg(CAST(PAY_2 AS DOUBLE)) AS mean,
       stddev_samp(CAST(PAY_2 AS DOUBLE)) AS stddev, CAST(min(PAY_2) AS DOUBLE) AS min, CAST(max(PAY_2) AS DOUBLE) AS max
FROM card_clients
UNION ALL
SELECT 'PAY_3' AS feature, CAST(count(PAY_3) AS BIGINT) AS n, avg(CAST(PAY_3 AS DOUBLE)) AS mean,
       stddev_samp(CAST(PAY_3 AS DOUBLE)) AS stddev, CAST(min(PAY_3) AS DOUBLE) AS min, CAST(max(PAY_3) AS DOUBLE) AS max
FROM card_clients
UNION ALL
SELECT 'PAY_4' AS feature, CAST(count(PAY_4) AS BIGINT) AS n, avg(CAST(PAY_4 AS DOUBLE)) AS mean,
       stddev_samp(CAST(PAY_4 AS DOUBLE)) AS stddev, CAST(min(PAY_4) AS DOUBLE) AS min, CAST(max(PAY_4) AS DOUBLE) AS max
FROM card_clients
UNION ALL
SELECT 'PAY_5' AS feature, CAST(count(PAY_5) AS BIGINT) AS n, avg(CAST(PAY_5 AS DOUBLE)) AS mean,
       stddev_samp(CAST(PAY_5 AS DOUBLE)) AS stddev, CAST(min(PAY_5) AS DOUBLE) AS min, CAST(max(PAY_5) AS DOUBLE) AS max
FROM card_clients
UNION ALL
SELECT 'PAY_6' AS feature, CAST(count(PAY_6) AS BIGINT) AS n, avg(CAST(PAY_6 AS DOUBLE)) AS mean,
       stddev_samp(CAST(PAY_6 AS DOUBLE)) AS stddev, CAST(min(PAY_6) AS DOUBLE) AS min, CAST(max(PAY_6) AS DOUBLE) AS max
FROM card_clients
