SELECT business_id, count(*) AS review_count,
       CASE WHEN trim(business_id, chars) IN (SELECT business_id FROM cleaned) THEN 'padding'
            WHEN lower(trim(business_id, chars)) IN (SELECT lower(business_id) FROM cleaned)
                THEN 'case'
            ELSE 'unknown' END AS cause
FROM reviews ANTI JOIN businesses USING (business_id), padding
WHERE business_id IS NOT NULL GROUP BY business_id, chars
