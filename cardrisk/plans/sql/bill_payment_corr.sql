SELECT CAST(4 AS INTEGER) AS month_no, CAST(0 AS INTEGER) AS lag,
       CASE WHEN regr_sxx(CAST(PAY_AMT6 AS DOUBLE), CAST(BILL_AMT6 AS DOUBLE)) * regr_syy(CAST(PAY_AMT6 AS DOUBLE), CAST(BILL_AMT6 AS DOUBLE)) > 0
            THEN greatest(-1.0, least(1.0, regr_sxy(CAST(PAY_AMT6 AS DOUBLE), CAST(BILL_AMT6 AS DOUBLE)) / sqrt(regr_sxx(CAST(PAY_AMT6 AS DOUBLE), CAST(BILL_AMT6 AS DOUBLE)) * regr_syy(CAST(PAY_AMT6 AS DOUBLE), CAST(BILL_AMT6 AS DOUBLE))))) END AS corr
FROM card_clients
UNION ALL
SELECT CAST(5 AS INTEGER) AS month_no, CAST(0 AS INTEGER) AS lag,
       CASE WHEN regr_sxx(CAST(PAY_AMT5 AS DOUBLE), CAST(BILL_AMT5 AS DOUBLE)) * regr_syy(CAST(PAY_AMT5 AS DOUBLE), CAST(BILL_AMT5 AS DOUBLE)) > 0
            THEN greatest(-1.0, least(1.0, regr_sxy(CAST(PAY_AMT5 AS DOUBLE), CAST(BILL_AMT5 AS DOUBLE)) / sqrt(regr_sxx(CAST(PAY_AMT5 AS DOUBLE), CAST(BILL_AMT5 AS DOUBLE)) * regr_syy(CAST(PAY_AMT5 AS DOUBLE), CAST(BILL_AMT5 AS DOUBLE))))) END AS corr
FROM card_clients
UNION ALL
SELECT CAST(6 AS INTEGER) AS month_no, CAST(0 AS INTEGER) AS lag,
       CASE WHEN regr_sxx(CAST(PAY_AMT4 AS DOUBLE), CAST(BILL_AMT4 AS DOUBLE)) * regr_syy(CAST(PAY_AMT4 AS DOUBLE), CAST(BILL_AMT4 AS DOUBLE)) > 0
            THEN greatest(-1.0, least(1.0, regr_sxy(CAST(PAY_AMT4 AS DOUBLE), CAST(BILL_AMT4 AS DOUBLE)) / sqrt(regr_sxx(CAST(PAY_AMT4 AS DOUBLE), CAST(BILL_AMT4 AS DOUBLE)) * regr_syy(CAST(PAY_AMT4 AS DOUBLE), CAST(BILL_AMT4 AS DOUBLE))))) END AS corr
FROM card_clients
UNION ALL
SELECT CAST(7 AS INTEGER) AS month_no, CAST(0 AS INTEGER) AS lag,
       CASE WHEN regr_sxx(CAST(PAY_AMT3 AS DOUBLE), CAST(BILL_AMT3 AS DOUBLE)) * regr_syy(CAST(PAY_AMT3 AS DOUBLE), CAST(BILL_AMT3 AS DOUBLE)) > 0
            THEN greatest(-1.0, least(1.0, regr_sxy(CAST(PAY_AMT3 AS DOUBLE), CAST(BILL_AMT3 AS DOUBLE)) / sqrt(regr_sxx(CAST(PAY_AMT3 AS DOUBLE), CAST(BILL_AMT3 AS DOUBLE)) * regr_syy(CAST(PAY_AMT3 AS DOUBLE), CAST(BILL_AMT3 AS DOUBLE))))) END AS corr
FROM card_clients
UNION ALL
SELECT CAST(8 AS INTEGER) AS month_no, CAST(0 AS INTEGER) AS lag,
       CASE WHEN regr_sxx(CAST(PAY_AMT2 AS DOUBLE), CAST(BILL_AMT2 AS DOUBLE)) * regr_syy(CAST(PAY_AMT2 AS DOUBLE), CAST(BILL_AMT2 AS DOUBLE)) > 0
            THEN greatest(-1.0, least(1.0, regr_sxy(CAST(PAY_AMT2 AS DOUBLE), CAST(BILL_AMT2 AS DOUBLE)) / sqrt(regr_sxx(CAST(PAY_AMT2 AS DOUBLE), CAST(BILL_AMT2 AS DOUBLE)) * regr_syy(CAST(PAY_AMT2 AS DOUBLE), CAST(BILL_AMT2 AS DOUBLE))))) END AS corr
FROM card_clients
UNION ALL
SELECT CAST(9 AS INTEGER) AS month_no, CAST(0 AS INTEGER) AS lag,
       CASE WHEN regr_sxx(CAST(PAY_AMT1 AS DOUBLE), CAST(BILL_AMT1 AS DOUBLE)) * regr_syy(CAST(PAY_AMT1 AS DOUBLE), CAST(BILL_AMT1 AS DOUBLE)) > 0
            THEN greatest(-1.0, least(1.0, regr_sxy(CAST(PAY_AMT1 AS DOUBLE), CAST(BILL_AMT1 AS DOUBLE)) / sqrt(regr_sxx(CAST(PAY_AMT1 AS DOUBLE), CAST(BILL_AMT1 AS DOUBLE)) * regr_syy(CAST(PAY_AMT1 AS DOUBLE), CAST(BILL_AMT1 AS DOUBLE))))) END AS corr
FROM card_clients
UNION ALL
SELECT CAST(4 AS INTEGER) AS month_no, CAST(1 AS INTEGER) AS lag,
       CASE WHEN regr_sxx(CAST(PAY_AMT5 AS DOUBLE), CAST(BILL_AMT6 AS DOUBLE)) * regr_syy(CAST(PAY_AMT5 AS DOUBLE), CAST(BILL_AMT6 AS DOUBLE)) > 0
            THEN greatest(-1.0, least(1.0, regr_sxy(CAST(PAY_AMT5 AS DOUBLE), CAST(BILL_AMT6 AS DOUBLE)) / sqrt(regr_sxx(CAST(PAY_AMT5 AS DOUBLE), CAST(BILL_AMT6 AS DOUBLE)) * regr_syy(CAST(PAY_AMT5 AS DOUBLE), CAST(BILL_AMT6 AS DOUBLE))))) END AS corr
FROM card_clients
UNION ALL
SELECT CAST(5 AS INTEGER) AS month_no, CAST(1 AS INTEGER) AS lag,
       CASE WHEN regr_sxx(CAST(PAY_AMT4 AS DOUBLE), CAST(BILL_AMT5 AS DOUBLE)) * regr_syy(CAST(PAY_AMT4 AS DOUBLE), CAST(BILL_AMT5 AS DOUBLE)) > 0
            THEN greatest(-1.0, least(1.0, regr_sxy(CAST(PAY_AMT4 AS DOUBLE), CAST(BILL_AMT5 AS DOUBLE)) / sqrt(regr_sxx(CAST(PAY_AMT4 AS DOUBLE), CAST(BILL_AMT5 AS DOUBLE)) * regr_syy(CAST(PAY_AMT4 AS DOUBLE), CAST(BILL_AMT5 AS DOUBLE))))) END AS corr
FROM card_clients
UNION ALL
SELECT CAST(6 AS INTEGER) AS month_no, CAST(1 AS INTEGER) AS lag,
       CASE WHEN regr_sxx(CAST(PAY_AMT3 AS DOUBLE), CAST(BILL_AMT4 AS DOUBLE)) * regr_syy(CAST(PAY_AMT3 AS DOUBLE), CAST(BILL_AMT4 AS DOUBLE)) > 0
            THEN greatest(-1.0, least(1.0, regr_sxy(CAST(PAY_AMT3 AS DOUBLE), CAST(BILL_AMT4 AS DOUBLE)) / sqrt(regr_sxx(CAST(PAY_AMT3 AS DOUBLE), CAST(BILL_AMT4 AS DOUBLE)) * regr_syy(CAST(PAY_AMT3 AS DOUBLE), CAST(BILL_AMT4 AS DOUBLE))))) END AS corr
FROM card_clients
UNION ALL
SELECT CAST(7 AS INTEGER) AS month_no, CAST(1 AS INTEGER) AS lag,
       CASE WHEN regr_sxx(CAST(PAY_AMT2 AS DOUBLE), CAST(BILL_AMT3 AS DOUBLE)) * regr_syy(CAST(PAY_AMT2 AS DOUBLE), CAST(BILL_AMT3 AS DOUBLE)) > 0
            THEN greatest(-1.0, least(1.0, regr_sxy(CAST(PAY_AMT2 AS DOUBLE), CAST(BILL_AMT3 AS DOUBLE)) / sqrt(regr_sxx(CAST(PAY_AMT2 AS DOUBLE), CAST(BILL_AMT3 AS DOUBLE)) * regr_syy(CAST(PAY_AMT2 AS DOUBLE), CAST(BILL_AMT3 AS DOUBLE))))) END AS corr
FROM card_clients
UNION ALL
SELECT CAST(8 AS INTEGER) AS month_no, CAST(1 AS INTEGER) AS lag,
       CASE WHEN regr_sxx(CAST(PAY_AMT1 AS DOUBLE), CAST(BILL_AMT2 AS DOUBLE)) * regr_syy(CAST(PAY_AMT1 AS DOUBLE), CAST(BILL_AMT2 AS DOUBLE)) > 0
            THEN greatest(-1.0, least(1.0, regr_sxy(CAST(PAY_AMT1 AS DOUBLE), CAST(BILL_AMT2 AS DOUBLE)) / sqrt(regr_sxx(CAST(PAY_AMT1 AS DOUBLE), CAST(BILL_AMT2 AS DOUBLE)) * regr_syy(CAST(PAY_AMT1 AS DOUBLE), CAST(BILL_AMT2 AS DOUBLE))))) END AS corr
FROM card_clients
