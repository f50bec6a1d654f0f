SELECT column_name AS feature, CAST(ordinal AS INTEGER) AS position,
       CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' END AS dtype,
       (SELECT CAST(count(*) AS BIGINT) FROM card_clients) AS n_rows, n_null
FROM (
  SELECT 'ID' AS column_name, 1 AS ordinal, CAST(count_if(ID IS NULL) AS BIGINT) AS n_null FROM card_clients
  UNION ALL
  SELECT 'LIMIT_BAL' AS column_name, 2 AS ordinal, CAST(count_if(LIMIT_BAL IS NULL) AS BIGINT) AS n_null FROM card_clients
  UNION ALL
  SELECT 'SEX' AS column_name, 3 AS ordinal, CAST(count_if(SEX IS NULL) AS BIGINT) AS n_null FROM card_clients
  UNION ALL
  SELECT 'EDUCATION' AS column_name, 4 AS ordinal, CAST(count_if(EDUCATION IS NULL) AS BIGINT) AS n_null FROM card_clients
  UNION ALL
  SELECT 'MARRIAGE' AS column_name, 5 AS ordinal, CAST(count_if(MARRIAGE IS NULL) AS BIGINT) AS n_null FROM card_clients
  UNION ALL
  SELECT 'AGE' AS column_name, 6 AS ordinal, CAST(count_if(AGE IS NULL) AS BIGINT) AS n_null FROM card_clients
  UNION ALL
  SELECT 'PAY_0' AS column_name, 7 AS ordinal, CAST(count_if(PAY_0 IS NULL) AS BIGINT) AS n_null FROM card_clients
  UNION ALL
  SELECT 'PAY_2' AS column_name, 8 AS ordinal, CAST(count_if(PAY_2 IS NULL) AS BIGINT) AS n_null FROM card_clients
  UNION ALL
  SELECT 'PAY_3' AS column_name, 9 AS ordinal, CAST(count_if(PAY_3 IS NULL) AS BIGINT) AS n_null FROM card_clients
  UNION ALL
  SELECT 'PAY_4' AS column_name, 10 AS ordinal, CAST(count_if(PAY_4 IS NULL) AS BIGINT) AS n_null FROM card_clients
  UNION ALL
  SELECT 'PAY_5' AS column_name, 11 AS ordinal, CAST(count_if(PAY_5 IS NULL) AS BIGINT) AS n_null FROM card_clients
  UNION ALL
  SELECT 'PAY_6' AS column_name, 12 AS ordinal, CAST(count_if(PAY_6 IS NULL) AS BIGINT) AS n_null FROM card_clients
  UNION ALL
  SELECT 'BILL_AMT1' AS column_name, 13 AS ordinal, CAST(count_if(BILL_AMT1 IS NULL) AS BIGINT) AS n_null FROM card_clients
  UNION ALL
  SELECT 'BILL_AMT2' AS column_name, 14 AS ordinal, CAST(count_if(BILL_AMT2 IS NULL) AS BIGINT) AS n_null FROM card_clients
  UNION ALL
  SELECT 'BILL_AMT3' AS column_name, 15 AS ordinal, CAST(count_if(BILL_AMT3 IS NULL) AS BIGINT) AS n_null FROM card_clients
  UNION ALL
  SELECT 'BILL_AMT4' AS column_name, 16 AS ordinal, CAST(count_if(BILL_AMT4 IS NULL) AS BIGINT) AS n_null FROM card_clients
  UNION ALL
  SELECT 'BILL_AMT5' AS column_name, 17 AS ordinal, CAST(count_if(BILL_AMT5 IS NULL) AS BIGINT) AS n_null FROM card_clients
  UNION ALL
  SELECT 'BILL_AMT6' AS column_name, 18 AS ordinal, CAST(count_if(BILL_AMT6 IS NULL) AS BIGINT) AS n_null FROM card_clients
  UNION ALL
  SELECT 'PAY_AMT1' AS column_name, 19 AS ordinal, CAST(count_if(PAY_AMT1 IS NULL) AS BIGINT) AS n_null FROM card_clients
  UNION ALL
  SELECT 'PAY_AMT2' AS column_name, 20 AS ordinal, CAST(count_if(PAY_AMT2 IS NULL) AS BIGINT) AS n_null FROM card_clients
  UNION ALL
  SELECT 'PAY_AMT3' AS column_name, 21 AS ordinal, CAST(count_if(PAY_AMT3 IS NULL) AS BIGINT) AS n_null FROM card_clients
  UNION ALL
  SELECT 'PAY_AMT4' AS column_name, 22 AS ordinal, CAST(count_if(PAY_AMT4 IS NULL) AS BIGINT) AS n_null FROM card_clients
  UNION ALL
  SELECT 'PAY_AMT5' AS column_name, 23 AS ordinal, CAST(count_if(PAY_AMT5 IS NULL) AS BIGINT) AS n_null FROM card_clients
  UNION ALL
  SELECT 'PAY_AMT6' AS column_name, 24 AS ordinal, CAST(count_if(PAY_AMT6 IS NULL) AS BIGINT) AS n_null FROM card_clients
  UNION ALL
  SELECT 'Y' AS column_name, 25 AS ordinal, CAST(count_if(Y IS NULL) AS BIGINT) AS n_null FROM card_clients
) nulls
JOIN (SELECT column_name AS cn, column_type FROM (DESCRIBE card_clients)) types ON types.cn = nulls.column_name
