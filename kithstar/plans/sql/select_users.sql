SELECT user_id,
       CASE WHEN friends IS NOT NULL THEN coalesce(array_to_string(friends, ','), '') END AS friends
FROM adjacency
WHERE user_id IN (SELECT user1 FROM pair_requests UNION SELECT user2 FROM pair_requests)
