SELECT user_a, user_b, mutual_friends FROM text_mutuals JOIN requested USING (user_a, user_b)
