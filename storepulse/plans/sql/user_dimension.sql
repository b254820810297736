SELECT * FROM user_dimension
