SELECT PAY_5 AS pay_may, CAST(count(Y) AS BIGINT) AS n_clients, CAST(sum(Y) AS BIGINT) AS n_defaults
FROM card_clients
GROUP BY PAY_5
ORDER BY PAY_5 ASC NULLS LAST
