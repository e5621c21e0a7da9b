SELECT review_id, user_id, business_id, stars, changed_at
FROM review_versions WHERE change_type <> 'delete'
UNION ALL
SELECT *, NULL FROM reviews ANTI JOIN review_versions USING (review_id)
WHERE review_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY review_id ORDER BY user_id NULLS LAST, business_id NULLS LAST, stars NULLS LAST
) = 1
