WITH winners AS (SELECT * FROM means ORDER BY avg_stars DESC, business_id DESC LIMIT 10)
SELECT details.*, avg_stars FROM winners, padding, details
WHERE details.business_id = trim(winners.business_id, chars)
