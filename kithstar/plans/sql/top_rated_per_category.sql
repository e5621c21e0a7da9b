SELECT category, row_number() OVER best_first::INT AS place, business_id, review_count, avg_stars
FROM business_categories JOIN means USING (business_id)
WINDOW best_first AS (PARTITION BY category ORDER BY avg_stars DESC, business_id DESC)
QUALIFY place <= 10
