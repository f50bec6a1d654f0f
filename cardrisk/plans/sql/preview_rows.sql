SELECT * FROM card_clients ORDER BY ID ASC NULLS LAST LIMIT 5
