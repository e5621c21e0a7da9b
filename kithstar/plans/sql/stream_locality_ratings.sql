SELECT user_id, business_id, stars FROM counted SEMI JOIN local_ids USING (business_id)
