-- Definitions that the statements in this folder share. They are put in front of each statement.
-- Friend lists are taken apart into links and joined, so that no logic is shared with the library.
WITH
padding AS (SELECT string_agg(chr(code::INT), '') AS chars FROM range(33) AS codes(code)),

users AS (SELECT DISTINCT user_id FROM adjacency WHERE user_id <> ''),
entries AS (
    SELECT * FROM (SELECT user_id, unnest(friends) AS friend_id FROM adjacency)
    WHERE user_id <> '' AND friend_id <> ''
),
links AS (SELECT DISTINCT * FROM entries),
friend_sides AS (
    SELECT a.* FROM links a JOIN links b ON a.user_id = b.friend_id AND a.friend_id = b.user_id
    WHERE a.user_id <> a.friend_id
),
friendships AS (
    SELECT user_id AS user_a, friend_id AS user_b FROM friend_sides WHERE user_id < friend_id
),
friend_counts AS (
    SELECT user_id, count(friend_id) AS friend_count
    FROM users LEFT JOIN friend_sides USING (user_id) GROUP BY user_id
),
common_friends AS (
    SELECT user_a, user_b, a.friend_id
    FROM friendships
    JOIN friend_sides a ON a.user_id = user_a
    JOIN friend_sides b ON b.user_id = user_b AND b.friend_id = a.friend_id
),
mutuals AS (
    SELECT user_a, user_b, count(b.friend_id) AS mutual_count,
           coalesce(string_agg(b.friend_id, ',' ORDER BY b.friend_id), '') AS mutual_friends
    FROM friendships
    JOIN links a ON a.user_id = user_a
    LEFT JOIN links b ON b.user_id = user_b AND b.friend_id = a.friend_id
    GROUP BY user_a, user_b
),
requested AS (
    SELECT least(user1, user2) AS user_a, greatest(user1, user2) AS user_b,
           count(*) AS request_count
    FROM pair_requests WHERE user1 <> '' AND user2 <> '' AND user1 <> user2 GROUP BY ALL
),

counted AS (SELECT * FROM reviews WHERE business_id IS NOT NULL AND isfinite(stars)),
means AS (
    SELECT business_id, count(*) AS review_count, avg(stars) AS avg_stars FROM counted GROUP BY ALL
),
cleaned AS (
    SELECT trim(business_id, chars) AS business_id,
           trim(coalesce(full_address, ''), chars) AS full_address,
           trim(coalesce(categories, ''), chars) AS categories
    FROM businesses, padding WHERE business_id IS NOT NULL
),
details AS (
    SELECT * FROM cleaned
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY full_address, categories) = 1
),
local_ids AS (SELECT business_id FROM businesses WHERE contains(lower(full_address), 'palo alto')),
business_localities AS (
    SELECT DISTINCT business_id, lower(locality) AS locality
    FROM businesses JOIN localities ON contains(lower(full_address), lower(locality))
    WHERE locality <> ''
),
business_categories AS (
    SELECT DISTINCT business_id, trim(item, ' ') AS category
    FROM (
        SELECT business_id, unnest(string_split(trim(categories, ' ')[6:-2], ',')) AS item
        FROM businesses WHERE trim(categories, ' ') LIKE 'List(%)'
    )
    WHERE trim(item, ' ') <> ''
),

text_lists AS (
    SELECT split_part(raw_line, chr(9), 1) AS user_id,
           [id FOR id IN string_split(split_part(raw_line, chr(9), 2), ',') IF id <> ''] AS friends
    FROM adjacency_lines WHERE trim(split_part(raw_line, chr(9), 1), ' ') <> ''
),
text_links AS (
    SELECT DISTINCT * FROM (
        SELECT split_part(raw_line, chr(9), 1) AS user_id,
               unnest(string_split(split_part(raw_line, chr(9), 2), ',')) AS friend_id
        FROM adjacency_lines
    )
    WHERE user_id <> '' AND friend_id <> ''
),
text_mutuals AS (
    SELECT p.user_id AS user_a, p.friend_id AS user_b, count(b.friend_id) AS mutual_count,
           coalesce(string_agg(b.friend_id, ',' ORDER BY b.friend_id), '') AS mutual_friends
    FROM text_links p
    JOIN text_links back ON back.user_id = p.friend_id AND back.friend_id = p.user_id
    JOIN text_links a ON a.user_id = p.user_id
    LEFT JOIN text_links b ON b.user_id = p.friend_id AND b.friend_id = a.friend_id
    WHERE p.user_id < p.friend_id
    GROUP BY p.user_id, p.friend_id
),
review_fields AS (
    SELECT raw_line, fields,
           CASE WHEN regexp_full_match(number, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(try_cast(number AS DOUBLE))
                THEN try_cast(number AS DOUBLE) END AS stars
    FROM (
        SELECT raw_line, string_split(raw_line, '::') AS fields, trim(fields[4], chars) AS number
        FROM review_lines, padding
    )
),
text_reviews AS (
    SELECT fields[1] AS review_id, fields[2] AS user_id, fields[3] AS business_id, stars
    FROM review_fields WHERE stars IS NOT NULL
),
text_businesses AS (
    SELECT fields[1] AS business_id, fields[2] AS full_address, fields[3] AS categories
    FROM (SELECT string_split(raw_line, '::') AS fields FROM business_lines)
    WHERE len(fields) >= 3
),
text_cleaned AS (
    SELECT trim(business_id, chars) AS business_id, trim(full_address, chars) AS full_address,
           trim(categories, chars) AS categories
    FROM text_businesses, padding
),
text_details AS (
    SELECT * FROM text_cleaned
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY full_address, categories) = 1
),
text_local_reviews AS (
    SELECT * FROM text_reviews WHERE business_id IN (
        SELECT business_id FROM text_businesses WHERE contains(lower(full_address), 'palo alto')
    )
),

new_reviews AS (
    SELECT DISTINCT *, epoch_us(changed_at) AS micros FROM review_feed
    WHERE change_type = 'new' AND business_id IS NOT NULL AND changed_at IS NOT NULL
      AND isfinite(stars)
),
review_versions AS (
    SELECT * FROM review_feed
    WHERE review_id IS NOT NULL AND changed_at IS NOT NULL
      AND change_type IN ('new', 'edit', 'delete')
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY changed_at DESC, event_id DESC) = 1
),
link_changes AS (
    SELECT DISTINCT * FROM friend_changes
    WHERE changed_at IS NOT NULL AND user_id <> '' AND friend_id <> ''
      AND change_type IN ('add', 'remove')
),
changed_links AS (
    SELECT user_id, friend_id FROM links ANTI JOIN link_changes USING (user_id, friend_id)
    UNION ALL
    SELECT user_id, friend_id FROM link_changes GROUP BY ALL
    HAVING last(change_type ORDER BY changed_at, change_id) = 'add'
),
changed_friend_sides AS (
    SELECT a.* FROM changed_links a
    JOIN changed_links b ON a.user_id = b.friend_id AND a.friend_id = b.user_id
    WHERE a.user_id <> a.friend_id
)
