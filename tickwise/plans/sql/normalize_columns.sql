-- uses _index_rows
SELECT * FROM index_rows
