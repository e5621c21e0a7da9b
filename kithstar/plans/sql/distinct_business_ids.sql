SELECT DISTINCT business_id FROM businesses WHERE business_id IS NOT NULL
