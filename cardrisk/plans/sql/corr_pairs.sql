WITH complete AS (
  SELECT row_number() OVER () AS rid, ID, LIMIT_BAL, SEX, EDUCATION, MARRIAGE, AGE, PAY_0, PAY_2, PAY_3, PAY_4, PAY_5, PAY_6, BILL_AMT1, BILL_AMT2, BILL_AMT3, BILL_AMT4, BILL_AMT5, BILL_AMT6, PAY_AMT1, PAY_AMT2, PAY_AMT3, PAY_AMT4, PAY_AMT5, PAY_AMT6, Y
  FROM card_clients
  WHERE ID IS NOT NULL AND LIMIT_BAL IS NOT NULL AND SEX IS NOT NULL AND EDUCATION IS NOT NULL AND MARRIAGE IS NOT NULL AND AGE IS NOT NULL
    AND PAY_0 IS NOT NULL AND PAY_2 IS NOT NULL AND PAY_3 IS NOT NULL AND PAY_4 IS NOT NULL AND PAY_5 IS NOT NULL AND PAY_6 IS NOT NULL
    AND BILL_AMT1 IS NOT NULL AND BILL_AMT2 IS NOT NULL AND BILL_AMT3 IS NOT NULL AND BILL_AMT4 IS NOT NULL AND BILL_AMT5 IS NOT NULL AND BILL_AMT6 IS NOT NULL
    AND PAY_AMT1 IS NOT NULL AND PAY_AMT2 IS NOT NULL AND PAY_AMT3 IS NOT NULL AND PAY_AMT4 IS NOT NULL AND PAY_AMT5 IS NOT NULL AND PAY_AMT6 IS NOT NULL
    AND Y IS NOT NULL
),
long AS (
  SELECT rid, feature, CAST(value AS DOUBLE) AS value
  FROM complete UNPIVOT (value FOR feature IN (ID, LIMIT_BAL, SEX, EDUCATION, MARRIAGE, AGE, PAY_0, PAY_2, PAY_3, PAY_4, PAY_5, PAY_6, BILL_AMT1, BILL_AMT2, BILL_AMT3, BILL_AMT4, BILL_AMT5, BILL_AMT6, PAY_AMT1, PAY_AMT2, PAY_AMT3, PAY_AMT4, PAY_AMT5, PAY_AMT6, Y))
),
pairs AS (
  SELECT a.feature AS feature_a, b.feature AS feature_b,
         CASE WHEN a.feature = b.feature THEN 1.0
              WHEN regr_sxx(b.value, a.value) * regr_syy(b.value, a.value) > 0
              THEN greatest(-1.0, least(1.0, regr_sxy(b.value, a.value)
                   / sqrt(regr_sxx(b.value, a.value) * regr_syy(b.value, a.value)))) END AS corr
  FROM long a JOIN long b ON a.rid = b.rid
  GROUP BY a.feature, b.feature
)
SELECT feature_a, feature_b, corr FROM pairs
