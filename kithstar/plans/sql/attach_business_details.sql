SELECT details.*, avg_stars FROM means, padding, details
WHERE details.business_id = trim(means.business_id, chars)
