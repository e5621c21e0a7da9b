SELECT r.event_id, r.user_id, r.business_id, count(DISTINCT l.user_id) AS friend_count,
       last(l.event_id ORDER BY l.micros, l.event_id) AS lead_event_id,
       last(l.user_id ORDER BY l.micros, l.event_id) AS lead_user_id
FROM new_reviews r
JOIN friend_sides s ON s.user_id = r.user_id
JOIN new_reviews l ON l.user_id = s.friend_id AND l.business_id = r.business_id
WHERE r.micros - l.micros BETWEEN 1 AND 720 * 3600000000
GROUP BY ALL
