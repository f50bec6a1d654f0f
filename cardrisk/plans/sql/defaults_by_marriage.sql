SELECT MARRIAGE AS marriage, CAST(count(Y) AS BIGINT) AS n_clients, CAST(sum(Y) AS BIGINT) AS n_defaults
FROM card_clients
GROUP BY MARRIAGE
ORDER BY MARRIAGE ASC NULLS LAST
