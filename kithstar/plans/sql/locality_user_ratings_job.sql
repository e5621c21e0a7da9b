SELECT user_id, stars FROM text_local_reviews
