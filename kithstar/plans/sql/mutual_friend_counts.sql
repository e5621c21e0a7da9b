SELECT user_a, user_b, mutual_count FROM mutuals
