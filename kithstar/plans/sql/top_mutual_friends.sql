SELECT user_a, user_b, mutual_count FROM mutuals ORDER BY mutual_count DESC, user_a, user_b LIMIT 10
