SELECT business_id, min(full_address) AS full_address FROM businesses
WHERE business_id IS NOT NULL AND contains(lower(businesses.full_address), 'palo alto')
GROUP BY business_id
