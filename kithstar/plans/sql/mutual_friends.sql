SELECT user_a, user_b, mutual_friends FROM mutuals WHERE user_a = '0' AND user_b = '4'
