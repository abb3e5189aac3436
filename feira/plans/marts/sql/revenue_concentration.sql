-- The revenue share of the top customers, from a full ranking. It is rounded in whole numbers.
-- Builds on: purchases
WITH ranked AS (
    SELECT (sum(paid) * 1000000)::HUGEINT AS revenue,
           row_number() OVER (ORDER BY sum(paid) DESC) AS place,
           count(*) OVER () AS customers
    FROM purchases
    GROUP BY customer_unique_id
), tops AS (
    SELECT top, count(place) AS clientes, sum(revenue) AS part,
           (SELECT nullif(sum(revenue), 0) FROM ranked) AS whole
    FROM (VALUES (10), (20), (50)) percentages (top)
    LEFT JOIN ranked ON place <= ceil(customers * top / 100)
    GROUP BY top
)
SELECT 'Top ' || top || '%' AS grupo, clientes,
       (sign(part) * sign(whole) * ((20000 * abs(part) + abs(whole)) // (2 * abs(whole)))::BIGINT
           * 0.01)::DECIMAL(18, 2) AS percentual_receita
FROM tops
