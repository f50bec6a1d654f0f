SELECT PAY_4 AS pay_jun, CAST(count(Y) AS BIGINT) AS n_clients, CAST(sum(Y) AS BIGINT) AS n_defaults
FROM card_clients
GROUP BY PAY_4
ORDER BY PAY_4 ASC NULLS LAST
