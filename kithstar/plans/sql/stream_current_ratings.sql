SELECT business_id, count(*) AS review_count, avg(stars) AS avg_stars
FROM review_versions
WHERE change_type <> 'delete' AND business_id IS NOT NULL AND isfinite(stars)
GROUP BY business_id
