WITH
numbered AS (SELECT *, row_number() OVER (ORDER BY changed_at, change_id) AS step FROM link_changes),
history AS (
    SELECT user_id, friend_id, step, change_type FROM numbered
    UNION ALL
    SELECT user_id, friend_id, 0, 'add' FROM links
),
periods AS (
    SELECT user_id AS holder, friend_id AS entry, step AS since,
           lead(step, 1, 9223372036854775807) OVER (PARTITION BY user_id, friend_id ORDER BY step)
               AS until
    FROM history QUALIFY change_type = 'add'
),
adds AS (SELECT * FROM numbered WHERE change_type = 'add' AND user_id <> friend_id),
own AS (
    SELECT change_id, entry
    FROM adds JOIN periods ON holder = user_id AND since < step AND step <= until
),
other AS (
    SELECT change_id, entry
    FROM adds JOIN periods ON holder = friend_id AND since < step AND step <= until
)
SELECT adds.change_id, user_id, friend_id,
       coalesce(bool_or(other.entry = user_id), false) AS listed_back,
       count(own.entry) AS mutual_count
FROM adds
LEFT JOIN other ON other.change_id = adds.change_id
LEFT JOIN own ON own.change_id = adds.change_id AND own.entry = other.entry
GROUP BY adds.change_id, user_id, friend_id
