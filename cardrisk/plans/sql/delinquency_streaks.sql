-- Longest run of consecutive late months (status 1 or more), April to September,
-- as the longest window of months that are all late.
WITH runs AS (
  SELECT Y, CAST(greatest(
      CASE WHEN (PAY_6 >= 1) THEN 1 ELSE 0 END,
      CASE WHEN (PAY_6 >= 1) AND (PAY_5 >= 1) THEN 2 ELSE 0 END,
      CASE WHEN (PAY_6 >= 1) AND (PAY_5 >= 1) AND (PAY_4 >= 1) THEN 3 ELSE 0 END,
      CASE WHEN (PAY_6 >= 1) AND (PAY_5 >= 1) AND (PAY_4 >= 1) AND (PAY_3 >= 1) THEN 4 ELSE 0 END,
      CASE WHEN (PAY_6 >= 1) AND (PAY_5 >= 1) AND (PAY_4 >= 1) AND (PAY_3 >= 1) AND (PAY_2 >= 1) THEN 5 ELSE 0 END,
      CASE WHEN (PAY_6 >= 1) AND (PAY_5 >= 1) AND (PAY_4 >= 1) AND (PAY_3 >= 1) AND (PAY_2 >= 1) AND (PAY_0 >= 1) THEN 6 ELSE 0 END,
      CASE WHEN (PAY_5 >= 1) THEN 1 ELSE 0 END,
      CASE WHEN (PAY_5 >= 1) AND (PAY_4 >= 1) THEN 2 ELSE 0 END,
      CASE WHEN (PAY_5 >= 1) AND (PAY_4 >= 1) AND (PAY_3 >= 1) THEN 3 ELSE 0 END,
      CASE WHEN (PAY_5 >= 1) AND (PAY_4 >= 1) AND (PAY_3 >= 1) AND (PAY_2 >= 1) THEN 4 ELSE 0 END,
      CASE WHEN (PAY_5 >= 1) AND (PAY_4 >= 1) AND (PAY_3 >= 1) AND (PAY_2 >= 1) AND (PAY_0 >= 1) THEN 5 ELSE 0 END,
      CASE WHEN (PAY_4 >= 1) THEN 1 ELSE 0 END,
      CASE WHEN (PAY_4 >= 1) AND (PAY_3 >= 1) THEN 2 ELSE 0 END,
      CASE WHEN (PAY_4 >= 1) AND (PAY_3 >= 1) AND (PAY_2 >= 1) THEN 3 ELSE 0 END,
      CASE WHEN (PAY_4 >= 1) AND (PAY_3 >= 1) AND (PAY_2 >= 1) AND (PAY_0 >= 1) THEN 4 ELSE 0 END,
      CASE WHEN (PAY_3 >= 1) THEN 1 ELSE 0 END,
      CASE WHEN (PAY_3 >= 1) AND (PAY_2 >= 1) THEN 2 ELSE 0 END,
      CASE WHEN (PAY_3 >= 1) AND (PAY_2 >= 1) AND (PAY_0 >= 1) THEN 3 ELSE 0 END,
      CASE WHEN (PAY_2 >= 1) THEN 1 ELSE 0 END,
      CASE WHEN (PAY_2 >= 1) AND (PAY_0 >= 1) THEN 2 ELSE 0 END,
      CASE WHEN (PAY_0 >= 1) THEN 1 ELSE 0 END) AS INTEGER) AS longest_late_run
  FROM card_clients
  WHERE PAY_6 IS NOT NULL AND PAY_5 IS NOT NULL AND PAY_4 IS NOT NULL AND PAY_3 IS NOT NULL AND PAY_2 IS NOT NULL AND PAY_0 IS NOT NULL
)
SELECT longest_late_run, CAST(count(Y) AS BIGINT) AS n_clients, CAST(sum(Y) AS BIGINT) AS n_defaults,
       CASE WHEN count(Y) > 0 THEN CAST(sum(Y) AS DOUBLE) / count(Y) END AS default_rate
FROM runs
GROUP BY longest_late_run
