WITH
visits AS (
    SELECT *, count(*) OVER (PARTITION BY business_id) AS audience
    FROM (SELECT DISTINCT business_id, user_id FROM reviews WHERE user_id IS NOT NULL)
),
candidates AS (
    SELECT a.business_id, b.business_id AS similar_id, count(*) AS shared_count,
           count(*) / (a.audience + b.audience - count(*)) AS jaccard
    FROM visits a JOIN visits b ON a.user_id = b.user_id AND a.business_id <> b.business_id
    GROUP BY a.business_id, b.business_id, a.audience, b.audience HAVING count(*) >= 2
)
SELECT business_id, row_number() OVER best_first::INT AS place, similar_id, shared_count, jaccard
FROM candidates
WINDOW best_first AS (PARTITION BY business_id ORDER BY jaccard DESC, similar_id DESC)
QUALIFY place <= 10
