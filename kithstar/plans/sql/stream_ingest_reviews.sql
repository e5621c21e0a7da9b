SELECT DISTINCT * FROM text_reviews
