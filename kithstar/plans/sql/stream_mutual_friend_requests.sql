SELECT user1, user2, mutual_friends
FROM pair_requests
LEFT JOIN mutuals ON user_a = least(user1, user2) AND user_b = greatest(user1, user2)
