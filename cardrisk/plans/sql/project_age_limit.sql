SELECT Y, AGE, LIMIT_BAL FROM card_clients
