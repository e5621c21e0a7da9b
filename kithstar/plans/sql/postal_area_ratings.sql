WITH
endings AS (
    SELECT business_id,
           regexp_extract(trim(full_address, chars), ', ([A-Z]{2}) (\d{5})(?:-\d{4})?$',
                          ['state', 'code']) AS area
    FROM businesses, padding
),
areas AS (SELECT business_id, min(area) AS area FROM endings WHERE area.state <> '' GROUP BY ALL),
placed AS (
    SELECT coalesce(area.state, '') AS state_code, coalesce(area.code, '') AS postcode,
           business_id, stars
    FROM counted LEFT JOIN areas USING (business_id)
)
SELECT state_code, postcode, count(DISTINCT business_id) AS business_count,
       count(*) AS review_count, avg(stars) AS avg_stars
FROM placed GROUP BY ROLLUP (state_code, postcode)
