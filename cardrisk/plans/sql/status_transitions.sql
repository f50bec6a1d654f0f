WITH long AS (
  SELECT 5 AS month_no, PAY_6 AS from_status, PAY_5 AS to_status, Y FROM card_clients
  UNION ALL SELECT 6 AS month_no, PAY_5 AS from_status, PAY_4 AS to_status, Y FROM card_clients
  UNION ALL SELECT 7 AS month_no, PAY_4 AS from_status, PAY_3 AS to_status, Y FROM card_clients
  UNION ALL SELECT 8 AS month_no, PAY_3 AS from_status, PAY_2 AS to_status, Y FROM card_clients
  UNION ALL SELECT 9 AS month_no, PAY_2 AS from_status, PAY_0 AS to_status, Y FROM card_clients
)
SELECT CAST(month_no AS INTEGER) AS month_no, from_status, to_status,
       CAST(count(*) AS BIGINT) AS n_clients, CAST(sum(Y) AS BIGINT) AS n_defaults
FROM long
WHERE from_status IS NOT NULL AND to_status IS NOT NULL
GROUP BY ALL
