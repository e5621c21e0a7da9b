WITH flips AS (
    SELECT * FROM link_changes
    QUALIFY change_type <> lag(change_type, 1, 'remove')
        OVER (PARTITION BY user_id, friend_id ORDER BY changed_at, change_id)
)
SELECT change_id AS opened_by, user_id, friend_id, changed_at AS listed_from,
       lead(changed_at) OVER (PARTITION BY user_id, friend_id ORDER BY changed_at, change_id)
           AS listed_until
FROM flips QUALIFY change_type = 'add'
