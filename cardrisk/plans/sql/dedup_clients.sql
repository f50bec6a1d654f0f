SELECT DISTINCT ON (ID) * FROM card_clients WHERE ID IS NOT NULL
