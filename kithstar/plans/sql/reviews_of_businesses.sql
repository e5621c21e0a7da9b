SELECT * FROM reviews SEMI JOIN businesses USING (business_id)
