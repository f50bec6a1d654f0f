SELECT CASE WHEN AGE IS NULL THEN NULL WHEN AGE < 30 THEN 'under_30' WHEN AGE < 60 THEN '30_to_59'
            WHEN AGE < 70 THEN '60_to_69' ELSE '70_plus' END AS band,
       CAST(count(Y) AS BIGINT) AS n_clients, CAST(sum(Y) AS BIGINT) AS n_defaults,
       CASE WHEN count(Y) > 0 THEN CAST(sum(Y) AS DOUBLE) / count(Y) END AS default_rate
FROM card_clients
GROUP BY ALL
