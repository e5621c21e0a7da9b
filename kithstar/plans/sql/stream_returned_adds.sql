WITH adds AS (
    SELECT *, epoch_us(changed_at) AS micros FROM link_changes
    WHERE change_type = 'add' AND user_id <> friend_id
)
SELECT a.change_id AS first_change_id, b.change_id AS return_change_id, a.user_id, a.friend_id,
       (b.micros - a.micros) // 1000000 AS wait_seconds
FROM adds a JOIN adds b ON a.user_id = b.friend_id AND a.friend_id = b.user_id
WHERE (a.micros, a.change_id) < (b.micros, b.change_id) AND b.micros - a.micros <= 168 * 3600000000
