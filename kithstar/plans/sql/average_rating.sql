SELECT * FROM means
