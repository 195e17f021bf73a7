SELECT * FROM filled
