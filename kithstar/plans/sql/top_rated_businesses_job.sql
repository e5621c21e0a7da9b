WITH winners AS (
    SELECT business_id AS id, avg(stars) AS avg_stars FROM text_reviews GROUP BY id
    ORDER BY avg_stars DESC, id DESC LIMIT 10
)
SELECT text_details.*, avg_stars FROM winners, padding, text_details
WHERE business_id = trim(id, chars)
