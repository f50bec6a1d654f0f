SELECT Y, AGE, BILL_AMT1 AS BILL_AMT_SEP FROM card_clients
