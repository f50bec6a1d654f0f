SELECT PAY_3 AS pay_jul, CAST(count(Y) AS BIGINT) AS n_clients, CAST(sum(Y) AS BIGINT) AS n_defaults
FROM card_clients
GROUP BY PAY_3
ORDER BY PAY_3 ASC NULLS LAST
