SELECT * FROM text_reviews
