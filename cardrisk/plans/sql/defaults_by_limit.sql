SELECT LIMIT_BAL AS limit_bal, CAST(count(Y) AS BIGINT) AS n_clients, CAST(sum(Y) AS BIGINT) AS n_defaults
FROM card_clients
GROUP BY LIMIT_BAL
ORDER BY LIMIT_BAL ASC NULLS LAST
