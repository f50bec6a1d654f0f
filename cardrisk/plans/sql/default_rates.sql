WITH long AS (
  SELECT 'SEX' AS feature, CAST(SEX AS DOUBLE) AS value, Y FROM card_clients
  UNION ALL SELECT 'EDUCATION' AS feature, CAST(EDUCATION AS DOUBLE) AS value, Y FROM card_clients
  UNION ALL SELECT 'MARRIAGE' AS feature, CAST(MARRIAGE AS DOUBLE) AS value, Y FROM card_clients
  UNION ALL SELECT 'PAY_0' AS feature, CAST(PAY_0 AS DOUBLE) AS value, Y FROM card_clients
  UNION ALL SELECT 'PAY_2' AS feature, CAST(PAY_2 AS DOUBLE) AS value, Y FROM card_clients
  UNION ALL SELECT 'PAY_3' AS feature, CAST(PAY_3 AS DOUBLE) AS value, Y FROM card_clients
  UNION ALL SELECT 'PAY_4' AS feature, CAST(PAY_4 AS DOUBLE) AS value, Y FROM card_clients
  UNION ALL SELECT 'PAY_5' AS feature, CAST(PAY_5 AS DOUBLE) AS value, Y FROM card_clients
  UNION ALL SELECT 'PAY_6' AS feature, CAST(PAY_6 AS DOUBLE) AS value, Y FROM card_clients
  UNION ALL SELECT 'AGE' AS feature, CAST(AGE AS DOUBLE) AS value, Y FROM card_clients
  UNION ALL SELECT 'LIMIT_BAL' AS feature, CAST(LIMIT_BAL AS DOUBLE) AS value, Y FROM card_clients
),
rates AS (
  SELECT feature, value, CAST(count(Y) AS BIGINT) AS n_clients, CAST(sum(Y) AS BIGINT) AS n_defaults,
         CASE WHEN count(Y) > 0 THEN CAST(sum(Y) AS DOUBLE) / count(Y) END AS default_rate
  FROM long GROUP BY feature, value
)
SELECT * FROM rates
