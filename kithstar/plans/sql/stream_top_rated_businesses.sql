SELECT row_number() OVER (ORDER BY avg_stars DESC, business_id DESC)::INT AS place, *
FROM means QUALIFY place <= 10
