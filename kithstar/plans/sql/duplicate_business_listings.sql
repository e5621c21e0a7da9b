WITH listings AS (
    SELECT DISTINCT regexp_replace(lower(full_address), '[^\pL\p{Nd}]', '', 'g') AS address_key,
                    regexp_replace(lower(categories), '[^\pL\p{Nd}]', '', 'g') AS category_key,
                    business_id
    FROM cleaned
)
SELECT *, min(business_id) OVER place AS kept_id, count(*) OVER place AS id_count
FROM listings WHERE address_key <> ''
WINDOW place AS (PARTITION BY address_key, category_key)
QUALIFY id_count > 1
