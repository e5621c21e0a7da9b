SELECT user_a, user_b, mutual_friends FROM text_mutuals WHERE user_a = '0' AND user_b = '4'
