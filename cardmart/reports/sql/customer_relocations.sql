-- Moves between cities.
-- uses: gold_dim_customer
WITH flows AS (
    SELECT o.city AS from_city, n.city AS to_city, count(*) AS moves, count(DISTINCT n.customer_id) AS customers,
           max(n.start_date) AS last_move
    FROM gold_dim_customer o JOIN gold_dim_customer n ON n.customer_id = o.customer_id AND n.start_date = o.end_date
    WHERE o.city <> n.city GROUP BY ALL
)
SELECT f.from_city, f.to_city, f.moves, f.customers, f.moves - coalesce(back.moves, 0) AS net_moves, f.last_move
FROM flows f LEFT JOIN flows back ON back.from_city = f.to_city AND back.to_city = f.from_city
