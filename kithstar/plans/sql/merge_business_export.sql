SELECT business_id, coalesce(e.full_address, s.full_address) AS full_address,
       coalesce(e.categories, s.categories) AS categories,
       CASE WHEN s.categories IS NULL THEN 'inserted'
            WHEN e.categories IS NULL THEN 'kept'
            WHEN e.full_address = s.full_address AND e.categories = s.categories THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM details s FULL JOIN text_details e USING (business_id)
