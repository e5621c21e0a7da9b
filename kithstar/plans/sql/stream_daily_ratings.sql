SELECT business_id, make_timestamp(micros)::DATE AS review_date,
       count(*) AS review_count, avg(stars) AS avg_stars
FROM new_reviews WHERE epoch_us(received_at) - micros <= 24 * 3600000000
GROUP BY ALL
