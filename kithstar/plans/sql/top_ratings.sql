SELECT business_id, avg_stars FROM means ORDER BY avg_stars DESC, business_id DESC LIMIT 10
