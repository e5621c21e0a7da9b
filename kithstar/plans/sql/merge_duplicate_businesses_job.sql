WITH RECURSIVE listings AS (
    SELECT DISTINCT regexp_replace(lower(full_address), '[^\pL\p{Nd}]', '', 'g') AS address_key,
                    regexp_replace(lower(categories), '[^\pL\p{Nd}]', '', 'g') AS category_key,
                    business_id
    FROM cleaned
),
matches AS (
    SELECT one.business_id AS listed_id, other.business_id AS reached
    FROM listings AS one JOIN listings AS other USING (address_key, category_key)
    WHERE address_key <> '' AND one.business_id <> other.business_id
),
chains AS (
    SELECT * FROM matches
    UNION
    SELECT chains.listed_id, matches.reached
    FROM chains JOIN matches ON chains.reached = matches.listed_id
),
members AS (SELECT listed_id, min(reached) AS kept_id FROM chains GROUP BY ALL),
merged AS (
    SELECT kept_id, string_agg(listed_id, ',' ORDER BY listed_id) AS merged_ids
    FROM members GROUP BY ALL
),
their_reviews AS (
    SELECT kept_id, listed_id, stars FROM reviews, padding, members
    WHERE trim(business_id, chars) = listed_id
)
SELECT kept_id, merged_ids,
       count(*) FILTER (listed_id <> kept_id) AS moved_reviews,
       count(*) FILTER (isfinite(stars)) AS review_count,
       avg(stars) FILTER (isfinite(stars)) AS avg_stars
FROM merged LEFT JOIN their_reviews USING (kept_id)
GROUP BY ALL
