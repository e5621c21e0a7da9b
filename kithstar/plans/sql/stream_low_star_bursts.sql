SELECT business_id, to_timestamp((floor(micros / 3600000000) - hours) * 3600) AS window_start,
       count(*) AS review_count, count(*) FILTER (stars <= 2) AS low_count
FROM new_reviews, range(6) AS offsets(hours)
GROUP BY ALL HAVING low_count >= 5 AND 2 * low_count >= review_count
