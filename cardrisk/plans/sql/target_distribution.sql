SELECT Y AS y, CAST(count(*) AS BIGINT) AS n_clients
FROM card_clients
GROUP BY Y
ORDER BY Y DESC NULLS LAST
