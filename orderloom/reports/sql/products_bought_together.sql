WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS held
    FROM (
        SELECT DISTINCT customer_id, order_date, product_id
        FROM order_details
        WHERE quantity_ordered > 0
    )
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
       count(*)::DOUBLE * (SELECT count(DISTINCT (customer_id, order_date)) FROM items)
           / (a.held * b.held) AS lift
FROM items a JOIN items b USING (customer_id, order_date)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.held, b.held
HAVING count(*) >= 3
