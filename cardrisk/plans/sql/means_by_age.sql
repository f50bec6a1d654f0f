SELECT AGE AS age,
       avg(CAST(ID AS DOUBLE)) AS avg_id,
       avg(CAST(LIMIT_BAL AS DOUBLE)) AS avg_limit_bal,
       avg(CAST(SEX AS DOUBLE)) AS avg_sex,
       avg(CAST(EDUCATION AS DOUBLE)) AS avg_education,
       avg(CAST(MARRIAGE AS DOUBLE)) AS avg_marriage,
       avg(CAST(AGE AS DOUBLE)) AS avg_age,
       avg(CAST(PAY_0 AS DOUBLE)) AS avg_pay_0,
       avg(CAST(PAY_2 AS DOUBLE)) AS avg_pay_2,
       avg(CAST(PAY_3 AS DOUBLE)) AS avg_pay_3,
       avg(CAST(PAY_4 AS DOUBLE)) AS avg_pay_4,
       avg(CAST(PAY_5 AS DOUBLE)) AS avg_pay_5,
       avg(CAST(PAY_6 AS DOUBLE)) AS avg_pay_6,
       avg(CAST(BILL_AMT1 AS DOUBLE)) AS avg_bill_amt1,
       avg(CAST(BILL_AMT2 AS DOUBLE)) AS avg_bill_amt2,
       avg(CAST(BILL_AMT3 AS DOUBLE)) AS avg_bill_amt3,
       avg(CAST(BILL_AMT4 AS DOUBLE)) AS avg_bill_amt4,
       avg(CAST(BILL_AMT5 AS DOUBLE)) AS avg_bill_amt5,
       avg(CAST(BILL_AMT6 AS DOUBLE)) AS avg_bill_amt6,
       avg(CAST(PAY_AMT1 AS DOUBLE)) AS avg_pay_amt1,
       avg(CAST(PAY_AMT2 AS DOUBLE)) AS avg_pay_amt2,
       avg(CAST(PAY_AMT3 AS DOUBLE)) AS avg_pay_amt3,
       avg(CAST(PAY_AMT4 AS DOUBLE)) AS avg_pay_amt4,
       avg(CAST(PAY_AMT5 AS DOUBLE)) AS avg_pay_amt5,
       avg(CAST(PAY_AMT6 AS DOUBLE)) AS avg_pay_amt6,
       avg(CAST(Y AS DOUBLE)) AS avg_y
FROM card_clients
GROUP BY AGE
ORDER BY AGE ASC NULLS LAST
