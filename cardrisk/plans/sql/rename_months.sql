SELECT ID, LIMIT_BAL, SEX, EDUCATION, MARRIAGE, AGE,
       PAY_0 AS PAY_SEP, PAY_2 AS PAY_AUG, PAY_3 AS PAY_JUL, PAY_4 AS PAY_JUN, PAY_5 AS PAY_MAY, PAY_6 AS PAY_APR,
       BILL_AMT1 AS BILL_AMT_SEP, BILL_AMT2 AS BILL_AMT_AUG, BILL_AMT3 AS BILL_AMT_JUL,
       BILL_AMT4 AS BILL_AMT_JUN, BILL_AMT5 AS BILL_AMT_MAY, BILL_AMT6 AS BILL_AMT_APR,
       PAY_AMT1 AS PAY_AMT_SEP, PAY_AMT2 AS PAY_AMT_AUG, PAY_AMT3 AS PAY_AMT_JUL,
       PAY_AMT4 AS PAY_AMT_JUN, PAY_AMT5 AS PAY_AMT_MAY, PAY_AMT6 AS PAY_AMT_APR,
       Y
FROM card_clients
