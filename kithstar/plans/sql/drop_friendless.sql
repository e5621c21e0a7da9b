SELECT user_id, coalesce(array_to_string(friends, ','), '') AS friends
FROM adjacency WHERE len(adjacency.friends) > 0
