SELECT 'Y' AS feature, CAST(count(Y) AS BIGINT) AS n, avg(CAST(Y AS DOUBLE)) AS mean,
       stddev_samp(CAST(Y AS DOUBLE)) AS stddev, CAST(min(Y) AS DOUBLE) AS min, CAST(max(Y) AS DOUBLE) AS max
FROM card_clients
UNION ALL
SELECT 'ID' AS feature, CAST(count(ID) AS BIGINT) AS n, avg(CAST(ID AS DOUBLE)) AS mean,
       stddev_samp(CAST(ID AS DOUBLE)) AS stddev, CAST(min(ID) AS DOUBLE) AS min, CAST(max(ID) AS DOUBLE) AS max
FROM card_clients
UNION ALL
SELECT 'LIMIT_BAL' AS feature, CAST(count(LIMIT_BAL) AS BIGINT) AS n, avg(CAST(LIMIT_BAL AS DOUBLE)) AS mean,
       stddev_samp(CAST(LIMIT_BAL AS DOUBLE)) AS stddev, CAST(min(LIMIT_BAL) AS DOUBLE) AS min, CAST(max(LIMIT_BAL) AS DOUBLE) AS max
FROM card_clients
UNION ALL
SELECT 'SEX' AS feature, CAST(count(SEX) AS BIGINT) AS n, avg(CAST(SEX AS DOUBLE)) AS mean,
       stddev_samp(CAST(SEX AS DOUBLE)) AS stddev, CAST(min(SEX) AS DOUBLE) AS min, CAST(max(SEX) AS DOUBLE) AS max
FROM card_clients
UNION ALL
SELECT 'EDUCATION' AS feature, CAST(count(EDUCATION) AS BIGINT) AS n, avg(CAST(EDUCATION AS DOUBLE)) AS mean,
       stddev_samp(CAST(EDUCATION AS DOUBLE)) AS stddev, CAST(min(EDUCATION) AS DOUBLE) AS min, CAST(max(EDUCATION) AS DOUBLE) AS max
FROM card_clients
UNION ALL
SELECT 'MARRIAGE' AS feature, CAST(count(MARRIAGE) AS BIGINT) AS n, avg(CAST(MARRIAGE AS DOUBLE)) AS mean,
       stddev_samp(CAST(MARRIAGE AS DOUBLE)) AS stddev, CAST(min(MARRIAGE) AS DOUBLE) AS min, CAST(max(MARRIAGE) AS DOUBLE) AS max
FROM card_clients
UNION ALL
SELECT 'AGE' AS feature, CAST(count(AGE) AS BIGINT) AS n, avg(CAST(AGE AS DOUBLE)) AS mean,
       stddev_samp(CAST(AGE AS DOUBLE)) AS stddev, CAST(min(AGE) AS DOUBLE) AS min, CAST(max(AGE) AS DOUBLE) AS max
FROM card_clients
