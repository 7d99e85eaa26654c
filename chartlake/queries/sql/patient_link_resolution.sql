SELECT * FROM survivors
