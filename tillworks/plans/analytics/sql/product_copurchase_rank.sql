-- with: product_pairs
WITH RECURSIVE edges AS MATERIALIZED (
    SELECT *, weight / sum(weight) OVER (PARTITION BY product_id) AS share
    FROM (
        SELECT
            unnest([product_a, product_b]) AS product_id,
            unnest([product_b, product_a]) AS other,
            shared_baskets AS weight
        FROM product_pairs
    )
),
even_score AS MATERIALIZED (SELECT 1 / nullif(count(DISTINCT product_id), 0) FROM edges),
scores (iteration, product_id, neighbours, score) AS (
    SELECT 0, product_id, count(*), (FROM even_score) FROM edges GROUP BY product_id
    UNION ALL
    SELECT iteration + 1, other, count(*), 0.15 * (FROM even_score) + 0.85 * sum(score * share)
    FROM scores
    JOIN edges USING (product_id)
    WHERE iteration < 20
    GROUP BY iteration, other
)
SELECT product_id, neighbours, score FROM scores WHERE iteration = 20
