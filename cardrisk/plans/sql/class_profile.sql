-- Whole-number values make every rounded mean exact in integer arithmetic.
SELECT Y AS y, CAST(count(Y) AS BIGINT) AS n_clients,
       CASE WHEN count(AGE) = 0 THEN NULL ELSE
         CAST(sign(sum(CAST(AGE AS HUGEINT))) * ((200 * abs(sum(CAST(AGE AS HUGEINT))) + count(AGE)) // (2 * count(AGE))) AS DOUBLE) / 100
       END AS avg_age,
       CASE WHEN count(LIMIT_BAL) = 0 THEN NULL ELSE
         CAST(sign(sum(CAST(LIMIT_BAL AS HUGEINT))) * ((200 * abs(sum(CAST(LIMIT_BAL AS HUGEINT))) + count(LIMIT_BAL)) // (2 * count(LIMIT_BAL))) AS DOUBLE) / 100
       END AS avg_limit_bal,
       CASE WHEN count(PAY_0) = 0 THEN NULL ELSE
         CAST(sign(sum(CAST(PAY_0 AS HUGEINT))) * ((200 * abs(sum(CAST(PAY_0 AS HUGEINT))) + count(PAY_0)) // (2 * count(PAY_0))) AS DOUBLE) / 100
       END AS avg_pay_sep,
       CASE WHEN count(PAY_2) = 0 THEN NULL ELSE
         CAST(sign(sum(CAST(PAY_2 AS HUGEINT))) * ((200 * abs(sum(CAST(PAY_2 AS HUGEINT))) + count(PAY_2)) // (2 * count(PAY_2))) AS DOUBLE) / 100
       END AS avg_pay_aug,
       CASE WHEN count(PAY_3) = 0 THEN NULL ELSE
         CAST(sign(sum(CAST(PAY_3 AS HUGEINT))) * ((200 * abs(sum(CAST(PAY_3 AS HUGEINT))) + count(PAY_3)) // (2 * count(PAY_3))) AS DOUBLE) / 100
       END AS avg_pay_jul,
       CASE WHEN count(PAY_4) = 0 THEN NULL ELSE
         CAST(sign(sum(CAST(PAY_4 AS HUGEINT))) * ((200 * abs(sum(CAST(PAY_4 AS HUGEINT))) + count(PAY_4)) // (2 * count(PAY_4))) AS DOUBLE) / 100
       END AS avg_pay_jun,
       CASE WHEN count(PAY_5) = 0 THEN NULL ELSE
         CAST(sign(sum(CAST(PAY_5 AS HUGEINT))) * ((200 * abs(sum(CAST(PAY_5 AS HUGEINT))) + count(PAY_5)) // (2 * count(PAY_5))) AS DOUBLE) / 100
       END AS avg_pay_may,
       CASE WHEN count(PAY_6) = 0 THEN NULL ELSE
         CAST(sign(sum(CAST(PAY_6 AS HUGEINT))) * ((200 * abs(sum(CAST(PAY_6 AS HUGEINT))) + count(PAY_6)) // (2 * count(PAY_6))) AS DOUBLE) / 100
       END AS avg_pay_apr,
       CASE WHEN count(BILL_AMT1) = 0 THEN NULL ELSE
         CAST(sign(sum(CAST(BILL_AMT1 AS HUGEINT))) * ((200 * abs(sum(CAST(BILL_AMT1 AS HUGEINT))) + count(BILL_AMT1)) // (2 * count(BILL_AMT1))) AS DOUBLE) / 100
       END AS avg_bill_amt_sep,
       CASE WHEN count(BILL_AMT2) = 0 THEN NULL ELSE
         CAST(sign(sum(CAST(BILL_AMT2 AS HUGEINT))) * ((200 * abs(sum(CAST(BILL_AMT2 AS HUGEINT))) + count(BILL_AMT2)) // (2 * count(BILL_AMT2))) AS DOUBLE) / 100
       END AS avg_bill_amt_aug,
       CASE WHEN count(BILL_AMT3) = 0 THEN NULL ELSE
         CAST(sign(sum(CAST(BILL_AMT3 AS HUGEINT))) * ((200 * abs(sum(CAST(BILL_AMT3 AS HUGEINT))) + count(BILL_AMT3)) // (2 * count(BILL_AMT3))) AS DOUBLE) / 100
       END AS avg_bill_amt_jul,
       CASE WHEN count(BILL_AMT4) = 0 THEN NULL ELSE
         CAST(sign(sum(CAST(BILL_AMT4 AS HUGEINT))) * ((200 * abs(sum(CAST(BILL_AMT4 AS HUGEINT))) + count(BILL_AMT4)) // (2 * count(BILL_AMT4))) AS DOUBLE) / 100
       END AS avg_bill_amt_jun,
       CASE WHEN count(BILL_AMT5) = 0 THEN NULL ELSE
         CAST(sign(sum(CAST(BILL_AMT5 AS HUGEINT))) * ((200 * abs(sum(CAST(BILL_AMT5 AS HUGEINT))) + count(BILL_AMT5)) // (2 * count(BILL_AMT5))) AS DOUBLE) / 100
       END AS avg_bill_amt_may,
       CASE WHEN count(BILL_AMT6) = 0 THEN NULL ELSE
         CAST(sign(sum(CAST(BILL_AMT6 AS HUGEINT))) * ((200 * abs(sum(CAST(BILL_AMT6 AS HUGEINT))) + count(BILL_AMT6)) // (2 * count(BILL_AMT6))) AS DOUBLE) / 100
       END AS avg_bill_amt_apr,
       CASE WHEN count(PAY_AMT1) = 0 THEN NULL ELSE
         CAST(sign(sum(CAST(PAY_AMT1 AS HUGEINT))) * ((200 * abs(sum(CAST(PAY_AMT1 AS HUGEINT))) + count(PAY_AMT1)) // (2 * count(PAY_AMT1))) AS DOUBLE) / 100
       END AS avg_pay_amt_sep,
       CASE WHEN count(PAY_AMT2) = 0 THEN NULL ELSE
         CAST(sign(sum(CAST(PAY_AMT2 AS HUGEINT))) * ((200 * abs(sum(CAST(PAY_AMT2 AS HUGEINT))) + count(PAY_AMT2)) // (2 * count(PAY_AMT2))) AS DOUBLE) / 100
       END AS avg_pay_amt_aug,
       CASE WHEN count(PAY_AMT3) = 0 THEN NULL ELSE
         CAST(sign(sum(CAST(PAY_AMT3 AS HUGEINT))) * ((200 * abs(sum(CAST(PAY_AMT3 AS HUGEINT))) + count(PAY_AMT3)) // (2 * count(PAY_AMT3))) AS DOUBLE) / 100
       END AS avg_pay_amt_jul,
       CASE WHEN count(PAY_AMT4) = 0 THEN NULL ELSE
         CAST(sign(sum(CAST(PAY_AMT4 AS HUGEINT))) * ((200 * abs(sum(CAST(PAY_AMT4 AS HUGEINT))) + count(PAY_AMT4)) // (2 * count(PAY_AMT4))) AS DOUBLE) / 100
       END AS avg_pay_amt_jun,
       CASE WHEN count(PAY_AMT5) = 0 THEN NULL ELSE
         CAST(sign(sum(CAST(PAY_AMT5 AS HUGEINT))) * ((200 * abs(sum(CAST(PAY_AMT5 AS HUGEINT))) + count(PAY_AMT5)) // (2 * count(PAY_AMT5))) AS DOUBLE) / 100
       END AS avg_pay_amt_may,
       CASE WHEN count(PAY_AMT6) = 0 THEN NULL ELSE
         CAST(sign(sum(CAST(PAY_AMT6 AS HUGEINT))) * ((200 * abs(sum(CAST(PAY_AMT6 AS HUGEINT))) + count(PAY_AMT6)) // (2 * count(PAY_AMT6))) AS DOUBLE) / 100
       END AS avg_pay_amt_apr
FROM card_clients
GROUP BY Y
ORDER BY n_clients DESC, Y ASC NULLS LAST
