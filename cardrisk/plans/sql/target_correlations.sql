WITH long AS (
  SELECT 'LIMIT_BAL' AS feature, CAST(LIMIT_BAL AS DOUBLE) AS value, CAST(Y AS DOUBLE) AS y FROM card_clients
  UNION ALL SELECT 'SEX' AS feature, CAST(SEX AS DOUBLE) AS value, CAST(Y AS DOUBLE) AS y FROM card_clients
  UNION ALL SELECT 'EDUCATION' AS feature, CAST(EDUCATION AS DOUBLE) AS value, CAST(Y AS DOUBLE) AS y FROM card_clients
  UNION ALL SELECT 'MARRIAGE' AS feature, CAST(MARRIAGE AS DOUBLE) AS value, CAST(Y AS DOUBLE) AS y FROM card_clients
  UNION ALL SELECT 'AGE' AS feature, CAST(AGE AS DOUBLE) AS value, CAST(Y AS DOUBLE) AS y FROM card_clients
  UNION ALL SELECT 'PAY_0' AS feature, CAST(PAY_0 AS DOUBLE) AS value, CAST(Y AS DOUBLE) AS y FROM card_clients
  UNION ALL SELECT 'PAY_2' AS feature, CAST(PAY_2 AS DOUBLE) AS value, CAST(Y AS DOUBLE) AS y FROM card_clients
  UNION ALL SELECT 'PAY_3' AS feature, CAST(PAY_3 AS DOUBLE) AS value, CAST(Y AS DOUBLE) AS y FROM card_clients
  UNION ALL SELECT 'PAY_4' AS feature, CAST(PAY_4 AS DOUBLE) AS value, CAST(Y AS DOUBLE) AS y FROM card_clients
  UNION ALL SELECT 'PAY_5' AS feature, CAST(PAY_5 AS DOUBLE) AS value, CAST(Y AS DOUBLE) AS y FROM card_clients
  UNION ALL SELECT 'PAY_6' AS feature, CAST(PAY_6 AS DOUBLE) AS value, CAST(Y AS DOUBLE) AS y FROM card_clients
  UNION ALL SELECT 'BILL_AMT1' AS feature, CAST(BILL_AMT1 AS DOUBLE) AS value, CAST(Y AS DOUBLE) AS y FROM card_clients
  UNION ALL SELECT 'BILL_AMT2' AS feature, CAST(BILL_AMT2 AS DOUBLE) AS value, CAST(Y AS DOUBLE) AS y FROM card_clients
  UNION ALL SELECT 'BILL_AMT3' AS feature, CAST(BILL_AMT3 AS DOUBLE) AS value, CAST(Y AS DOUBLE) AS y FROM card_clients
  UNION ALL SELECT 'BILL_AMT4' AS feature, CAST(BILL_AMT4 AS DOUBLE) AS value, CAST(Y AS DOUBLE) AS y FROM card_clients
  UNION ALL SELECT 'BILL_AMT5' AS feature, CAST(BILL_AMT5 AS DOUBLE) AS value, CAST(Y AS DOUBLE) AS y FROM card_clients
  UNION ALL SELECT 'BILL_AMT6' AS feature, CAST(BILL_AMT6 AS DOUBLE) AS value, CAST(Y AS DOUBLE) AS y FROM card_clients
  UNION ALL SELECT 'PAY_AMT1' AS feature, CAST(PAY_AMT1 AS DOUBLE) AS value, CAST(Y AS DOUBLE) AS y FROM card_clients
  UNION ALL SELECT 'PAY_AMT2' AS feature, CAST(PAY_AMT2 AS DOUBLE) AS value, CAST(Y AS DOUBLE) AS y FROM card_clients
  UNION ALL SELECT 'PAY_AMT3' AS feature, CAST(PAY_AMT3 AS DOUBLE) AS value, CAST(Y AS DOUBLE) AS y FROM card_clients
  UNION ALL SELECT 'PAY_AMT4' AS feature, CAST(PAY_AMT4 AS DOUBLE) AS value, CAST(Y AS DOUBLE) AS y FROM card_clients
  UNION ALL SELECT 'PAY_AMT5' AS feature, CAST(PAY_AMT5 AS DOUBLE) AS value, CAST(Y AS DOUBLE) AS y FROM card_clients
  UNION ALL SELECT 'PAY_AMT6' AS feature, CAST(PAY_AMT6 AS DOUBLE) AS value, CAST(Y AS DOUBLE) AS y FROM card_clients
),
r AS (
  SELECT feature, CASE WHEN regr_sxx(y, value) * regr_syy(y, value) > 0
            THEN greatest(-1.0, least(1.0, regr_sxy(y, value) / sqrt(regr_sxx(y, value) * regr_syy(y, value)))) END AS corr
  FROM long GROUP BY feature
)
SELECT feature, corr, CAST(rank() OVER (ORDER BY abs(corr) DESC NULLS LAST) AS INTEGER) AS rank FROM r
