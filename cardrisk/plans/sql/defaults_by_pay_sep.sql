SELECT PAY_0 AS pay_sep, CAST(count(Y) AS BIGINT) AS n_clients, CAST(sum(Y) AS BIGINT) AS n_defaults
FROM card_clients
GROUP BY PAY_0
ORDER BY PAY_0 ASC NULLS LAST
