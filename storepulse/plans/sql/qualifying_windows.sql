SELECT * FROM qualifying
