SELECT PAY_6 AS pay_apr, CAST(count(Y) AS BIGINT) AS n_clients, CAST(sum(Y) AS BIGINT) AS n_defaults
FROM card_clients
GROUP BY PAY_6
ORDER BY PAY_6 ASC NULLS LAST
