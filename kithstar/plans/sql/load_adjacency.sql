SELECT user_id, coalesce(array_to_string(friends, ','), '') AS friends, len(friends) AS entry_count
FROM text_lists
