SELECT business_id, stars FROM reviews
