SELECT trim(business_id, chars) AS business_id, avg_stars FROM means, padding
WHERE NOT regexp_matches(means.business_id, '[\t\n\r]')
