SELECT * FROM code_dimension
