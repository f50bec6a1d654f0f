-- Whole-number limits make the rounded mean exact in integer arithmetic.
SELECT EDUCATION AS education, CAST(count(Y) AS BIGINT) AS n_clients,
       CASE WHEN count(LIMIT_BAL) = 0 THEN NULL ELSE
         CAST(sign(sum(CAST(LIMIT_BAL AS HUGEINT))) * ((200 * abs(sum(CAST(LIMIT_BAL AS HUGEINT))) + count(LIMIT_BAL)) // (2 * count(LIMIT_BAL))) AS DOUBLE) / 100
       END AS avg_limit_bal
FROM card_clients
GROUP BY EDUCATION
ORDER BY EDUCATION ASC NULLS LAST
