-- uses _adjusted
SELECT * FROM adjusted
