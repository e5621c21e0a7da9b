SELECT locality, reviews.* FROM reviews JOIN business_localities USING (business_id)
