SELECT user_a, user_b, mutual_friends FROM mutuals
