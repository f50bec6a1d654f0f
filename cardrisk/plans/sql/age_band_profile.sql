SELECT CASE WHEN AGE IS NULL THEN NULL WHEN AGE < 30 THEN 'under_30' WHEN AGE < 60 THEN '30_to_59'
            WHEN AGE < 70 THEN '60_to_69' ELSE '70_plus' END AS band, Y AS y,
       CAST(count(*) AS BIGINT) AS n_clients, avg(LIMIT_BAL) AS mean, stddev_samp(LIMIT_BAL) AS stddev
FROM card_clients
GROUP BY ALL
