WITH winners AS (
    SELECT business_id AS id, avg(stars) AS avg_stars FROM text_local_reviews GROUP BY id
    ORDER BY avg_stars DESC, id DESC LIMIT 10
)
SELECT text_cleaned.*, avg_stars FROM winners, padding, text_cleaned
WHERE business_id = trim(id, chars) AND contains(lower(full_address), 'palo alto')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY full_address, categories) = 1
