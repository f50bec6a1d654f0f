SELECT SEX AS sex, CAST(count(Y) AS BIGINT) AS n_clients, CAST(sum(Y) AS BIGINT) AS n_defaults
FROM card_clients
GROUP BY SEX
ORDER BY SEX ASC NULLS LAST
