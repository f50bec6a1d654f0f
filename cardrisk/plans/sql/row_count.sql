SELECT CAST(count(*) AS BIGINT) AS n_rows FROM card_clients
