SELECT business_id, count(*) AS review_count,
       count(*) FILTER (stars < 2) AS stars_1,
       count(*) FILTER (floor(stars) = 2) AS stars_2,
       count(*) FILTER (floor(stars) = 3) AS stars_3,
       count(*) FILTER (floor(stars) = 4) AS stars_4,
       count(*) FILTER (stars >= 5) AS stars_5,
       median(stars) AS median_stars, stddev_pop(stars) AS stddev_stars
FROM counted GROUP BY business_id
