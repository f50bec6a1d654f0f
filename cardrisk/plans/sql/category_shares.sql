WITH long AS (
  SELECT 'SEX' AS feature, SEX AS value FROM card_clients
  UNION ALL SELECT 'EDUCATION' AS feature, EDUCATION AS value FROM card_clients
  UNION ALL SELECT 'MARRIAGE' AS feature, MARRIAGE AS value FROM card_clients
  UNION ALL SELECT 'Y' AS feature, Y AS value FROM card_clients
),
counts AS (SELECT feature, value, CAST(count(*) AS BIGINT) AS n_clients FROM long GROUP BY feature, value)
SELECT feature, value, n_clients, n_clients / sum(n_clients) OVER (PARTITION BY feature) AS share FROM counts
