SELECT * FROM landed_fetches
