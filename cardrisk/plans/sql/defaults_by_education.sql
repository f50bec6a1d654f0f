SELECT EDUCATION AS education, CAST(count(Y) AS BIGINT) AS n_clients, CAST(sum(Y) AS BIGINT) AS n_defaults
FROM card_clients
GROUP BY EDUCATION
ORDER BY EDUCATION ASC NULLS LAST
