SELECT CASE WHEN regr_sxx(CAST(Y AS DOUBLE), CAST(AGE AS DOUBLE)) * regr_syy(CAST(Y AS DOUBLE), CAST(AGE AS DOUBLE)) > 0
            THEN greatest(-1.0, least(1.0, regr_sxy(CAST(Y AS DOUBLE), CAST(AGE AS DOUBLE)) / sqrt(regr_sxx(CAST(Y AS DOUBLE), CAST(AGE AS DOUBLE)) * regr_syy(CAST(Y AS DOUBLE), CAST(AGE AS DOUBLE))))) END AS corr
FROM card_clients
