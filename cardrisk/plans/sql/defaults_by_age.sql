SELECT AGE AS age, CAST(count(Y) AS BIGINT) AS n_clients, CAST(sum(Y) AS BIGINT) AS n_defaults
FROM card_clients
GROUP BY AGE
ORDER BY AGE ASC NULLS LAST
