SELECT 'AGE' AS feature, avg(CASE WHEN Y = 1 THEN CAST(AGE AS DOUBLE) END) AS avg_default,
       avg(CASE WHEN Y = 0 THEN CAST(AGE AS DOUBLE) END) AS avg_other,
       avg(CASE WHEN Y = 1 THEN CAST(AGE AS DOUBLE) END) - avg(CASE WHEN Y = 0 THEN CAST(AGE AS DOUBLE) END) AS gap
FROM card_clients
UNION ALL
SELECT 'LIMIT_BAL' AS feature, avg(CASE WHEN Y = 1 THEN CAST(LIMIT_BAL AS DOUBLE) END) AS avg_default,
       avg(CASE WHEN Y = 0 THEN CAST(LIMIT_BAL AS DOUBLE) END) AS avg_other,
       avg(CASE WHEN Y = 1 THEN CAST(LIMIT_BAL AS DOUBLE) END) - avg(CASE WHEN Y = 0 THEN CAST(LIMIT_BAL AS DOUBLE) END) AS gap
FROM card_clients
UNION ALL
SELECT 'PAY_0' AS feature, avg(CASE WHEN Y = 1 THEN CAST(PAY_0 AS DOUBLE) END) AS avg_default,
       avg(CASE WHEN Y = 0 THEN CAST(PAY_0 AS DOUBLE) END) AS avg_other,
       avg(CASE WHEN Y = 1 THEN CAST(PAY_0 AS DOUBLE) END) - avg(CASE WHEN Y = 0 THEN CAST(PAY_0 AS DOUBLE) END) AS gap
FROM card_clients
UNION ALL
SELECT 'PAY_2' AS feature, avg(CASE WHEN Y = 1 THEN CAST(PAY_2 AS DOUBLE) END) AS avg_default,
       avg(CASE WHEN Y = 0 THEN CAST(PAY_2 AS DOUBLE) END) AS avg_other,
       avg(CASE WHEN Y = 1 THEN CAST(PAY_2 AS DOUBLE) END) - avg(CASE WHEN Y = 0 THEN CAST(PAY_2 AS DOUBLE) END) AS gap
FROM card_clients
UNION ALL
SELECT 'PAY_3' AS feature, avg(CASE WHEN Y = 1 THEN CAST(PAY_3 AS DOUBLE) END) AS avg_default,
       avg(CASE WHEN Y = 0 THEN CAST(PAY_3 AS DOUBLE) END) AS avg_other,
       avg(CASE WHEN Y = 1 THEN CAST(PAY_3 AS DOUBLE) END) - avg(CASE WHEN Y = 0 THEN CAST(PAY_3 AS DOUBLE) END) AS gap
FROM card_clients
UNION ALL
SELECT 'PAY_4' AS feature, avg(CASE WHEN Y = 1 THEN CAST(PAY_4 AS DOUBLE) END) AS avg_default,
       avg(CASE WHEN Y = 0 THEN CAST(PAY_4 AS DOUBLE) END) AS avg_other,
       avg(CASE WHEN Y = 1 THEN CAST(PAY_4 AS DOUBLE) END) - avg(CASE WHEN Y = 0 THEN CAST(PAY_4 AS DOUBLE) END) AS gap
FROM card_clients
UNION ALL
SELECT 'PAY_5' AS feature, avg(CASE WHEN Y = 1 THEN CAST(PAY_5 AS DOUBLE) END) AS avg_default,
       avg(CASE WHEN Y = 0 THEN CAST(PAY_5 AS DOUBLE) END) AS avg_other,
       avg(CASE WHEN Y = 1 THEN CAST(PAY_5 AS DOUBLE) END) - avg(CASE WHEN Y = 0 THEN CAST(PAY_5 AS DOUBLE) END) AS gap
FROM card_clients
UNION ALL
SELECT 'PAY_6' AS feature, avg(CASE WHEN Y = 1 THEN CAST(PAY_6 AS DOUBLE) END) AS avg_default,
       avg(CASE WHEN Y = 0 THEN CAST(PAY_6 AS DOUBLE) END) AS avg_other,
       avg(CASE WHEN Y = 1 THEN CAST(PAY_6 AS DOUBLE) END) - avg(CASE WHEN Y = 0 THEN CAST(PAY_6 AS DOUBLE) END) AS gap
FROM card_clients
UNION ALL
SELECT 'BILL_AMT1' AS feature, avg(CASE WHEN Y = 1 THEN CAST(BILL_AMT1 AS DOUBLE) END) AS avg_default,
       avg(CASE WHEN Y = 0 THEN CAST(BILL_AMT1 AS DOUBLE) END) AS avg_other,
       avg(CASE WHEN Y = 1 THEN CAST(BILL_AMT1 AS DOUBLE) END) - avg(CASE WHEN Y = 0 THEN CAST(BILL_AMT1 AS DOUBLE) END) AS gap
FROM card_clients
UNION ALL
SELECT 'BILL_AMT2' AS feature, avg(CASE WHEN Y = 1 THEN CAST(BILL_AMT2 AS DOUBLE) END) AS avg_default,
       avg(CASE WHEN Y = 0 THEN CAST(BILL_AMT2 AS DOUBLE) END) AS avg_other,
       avg(CASE WHEN Y = 1 THEN CAST(BILL_AMT2 AS DOUBLE) END) - avg(CASE WHEN Y = 0 THEN CAST(BILL_AMT2 AS DOUBLE) END) AS gap
FROM card_clients
UNION ALL
SELECT 'BILL_AMT3' AS feature, avg(CASE WHEN Y = 1 THEN CAST(BILL_AMT3 AS DOUBLE) END) AS avg_default,
       avg(CASE WHEN Y = 0 THEN CAST(BILL_AMT3 AS DOUBLE) END) AS avg_other,
       avg(CASE WHEN Y = 1 THEN CAST(BILL_AMT3 AS DOUBLE) END) - avg(CASE WHEN Y = 0 THEN CAST(BILL_AMT3 AS DOUBLE) END) AS gap
FROM card_clients
UNION ALL
SELECT 'BILL_AMT4' AS feature, avg(CASE WHEN Y = 1 THEN CAST(BILL_AMT4 AS DOUBLE) END) AS avg_default,
       avg(CASE WHEN Y = 0 THEN CAST(BILL_AMT4 AS DOUBLE) END) AS avg_other,
       avg(CASE WHEN Y = 1 THEN CAST(BILL_AMT4 AS DOUBLE) END) - avg(CASE WHEN Y = 0 THEN CAST(BILL_AMT4 AS DOUBLE) END) AS gap
FROM card_clients
UNION ALL
SELECT 'BILL_AMT5' AS feature, avg(CASE WHEN Y = 1 THEN CAST(BILL_AMT5 AS DOUBLE) END) AS avg_default,
       avg(CASE WHEN Y = 0 THEN CAST(BILL_AMT5 AS DOUBLE) END) AS avg_other,
       avg(CASE WHEN Y = 1 THEN CAST(BILL_AMT5 AS DOUBLE) END) - avg(CASE WHEN Y = 0 THEN CAST(BILL_AMT5 AS DOUBLE) END) AS gap
FROM card_clients
UNION ALL
SELECT 'BILL_AMT6' AS feature, avg(CASE WHEN Y = 1 THEN CAST(BILL_AMT6 AS DOUBLE) END) AS avg_default,
       avg(CASE WHEN Y = 0 THEN CAST(BILL_AMT6 AS DOUBLE) END) AS avg_other,
       avg(CASE WHEN Y = 1 THEN CAST(BILL_AMT6 AS DOUBLE) END) - avg(CASE WHEN Y = 0 THEN CAST(BILL_AMT6 AS DOUBLE) END) AS gap
FROM card_clients
UNION ALL
SELECT 'PAY_AMT1' AS feature, avg(CASE WHEN Y = 1 THEN CAST(PAY_AMT1 AS DOUBLE) END) AS avg_default,
       avg(CASE WHEN Y = 0 THEN CAST(PAY_AMT1 AS DOUBLE) END) AS avg_other,
       avg(CASE WHEN Y = 1 THEN CAST(PAY_AMT1 AS DOUBLE) END) - avg(CASE WHEN Y = 0 THEN CAST(PAY_AMT1 AS DOUBLE) END) AS gap
FROM card_clients
UNION ALL
SELECT 'PAY_AMT2' AS feature, avg(CASE WHEN Y = 1 THEN CAST(PAY_AMT2 AS DOUBLE) END) AS avg_default,
       avg(CASE WHEN Y = 0 THEN CAST(PAY_AMT2 AS DOUBLE) END) AS avg_other,
       avg(CASE WHEN Y = 1 THEN CAST(PAY_AMT2 AS DOUBLE) END) - avg(CASE WHEN Y = 0 THEN CAST(PAY_AMT2 AS DOUBLE) END) AS gap
FROM card_clients
UNION ALL
SELECT 'PAY_AMT3' AS feature, avg(CASE WHEN Y = 1 THEN CAST(PAY_AMT3 AS DOUBLE) END) AS avg_default,
       avg(CASE WHEN Y = 0 THEN CAST(PAY_AMT3 AS DOUBLE) END) AS avg_other,
       avg(CASE WHEN Y = 1 THEN CAST(PAY_AMT3 AS DOUBLE) END) - avg(CASE WHEN Y = 0 THEN CAST(PAY_AMT3 AS DOUBLE) END) AS gap
FROM card_clients
UNION ALL
SELECT 'PAY_AMT4' AS feature, avg(CASE WHEN Y = 1 THEN CAST(PAY_AMT4 AS DOUBLE) END) AS avg_default,
       avg(CASE WHEN Y = 0 THEN CAST(PAY_AMT4 AS DOUBLE) END) AS avg_other,
       avg(CASE WHEN Y = 1 THEN CAST(PAY_AMT4 AS DOUBLE) END) - avg(CASE WHEN Y = 0 THEN CAST(PAY_AMT4 AS DOUBLE) END) AS gap
FROM card_clients
UNION ALL
SELECT 'PAY_AMT5' AS feature, avg(CASE WHEN Y = 1 THEN CAST(PAY_AMT5 AS DOUBLE) END) AS avg_default,
       avg(CASE WHEN Y = 0 THEN CAST(PAY_AMT5 AS DOUBLE) END) AS avg_other,
       avg(CASE WHEN Y = 1 THEN CAST(PAY_AMT5 AS DOUBLE) END) - avg(CASE WHEN Y = 0 THEN CAST(PAY_AMT5 AS DOUBLE) END) AS gap
FROM card_clients
UNION ALL
SELECT 'PAY_AMT6' AS feature, avg(CASE WHEN Y = 1 THEN CAST(PAY_AMT6 AS DOUBLE) END) AS avg_default,
       avg(CASE WHEN Y = 0 THEN CAST(PAY_AMT6 AS DOUBLE) END) AS avg_other,
       avg(CASE WHEN Y = 1 THEN CAST(PAY_AMT6 AS DOUBLE) END) - avg(CASE WHEN Y = 0 THEN CAST(PAY_AMT6 AS DOUBLE) END) AS gap
FROM card_clients
