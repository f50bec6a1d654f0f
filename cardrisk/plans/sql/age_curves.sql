SELECT AGE AS age, Y AS y, CAST(count(*) AS BIGINT) AS n_clients,
       avg(LIMIT_BAL) AS avg_limit_bal, avg(BILL_AMT1) AS avg_bill_amt_sep
FROM card_clients
GROUP BY AGE, Y
