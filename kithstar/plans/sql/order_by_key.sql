SELECT * FROM means ORDER BY business_id
