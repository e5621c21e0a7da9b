WITH winners AS (
    SELECT business_id AS id, avg_stars FROM means SEMI JOIN local_ids USING (business_id)
    ORDER BY avg_stars DESC, id DESC LIMIT 10
)
SELECT cleaned.*, avg_stars FROM winners, padding, cleaned
WHERE business_id = trim(id, chars) AND contains(lower(full_address), 'palo alto')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY full_address, categories) = 1
