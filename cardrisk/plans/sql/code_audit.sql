WITH long AS (
  SELECT 'SEX' AS feature, SEX AS value FROM card_clients
  UNION ALL SELECT 'EDUCATION' AS feature, EDUCATION AS value FROM card_clients
  UNION ALL SELECT 'MARRIAGE' AS feature, MARRIAGE AS value FROM card_clients
  UNION ALL SELECT 'Y' AS feature, Y AS value FROM card_clients
  UNION ALL SELECT 'PAY_0' AS feature, PAY_0 AS value FROM card_clients
  UNION ALL SELECT 'PAY_2' AS feature, PAY_2 AS value FROM card_clients
  UNION ALL SELECT 'PAY_3' AS feature, PAY_3 AS value FROM card_clients
  UNION ALL SELECT 'PAY_4' AS feature, PAY_4 AS value FROM card_clients
  UNION ALL SELECT 'PAY_5' AS feature, PAY_5 AS value FROM card_clients
  UNION ALL SELECT 'PAY_6' AS feature, PAY_6 AS value FROM card_clients
),
counts AS (SELECT feature, value, CAST(count(*) AS BIGINT) AS n_clients FROM long GROUP BY feature, value),
book AS (SELECT DISTINCT feature, code, label FROM code_book)
SELECT c.feature, c.value, b.label, b.code IS NOT NULL AS documented, c.n_clients
FROM counts c LEFT JOIN book b ON c.feature = b.feature AND c.value = b.code
