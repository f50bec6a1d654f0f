SELECT PAY_2 AS pay_aug, CAST(count(Y) AS BIGINT) AS n_clients, CAST(sum(Y) AS BIGINT) AS n_defaults
FROM card_clients
GROUP BY PAY_2
ORDER BY PAY_2 ASC NULLS LAST
