SELECT *, customer_id IS NOT NULL AND product_id IS NOT NULL AS resolved
FROM (
    SELECT customer_name, product_name, order_date, quantity_ordered,
           (SELECT max(c.customer_id) FROM model_customers c
            WHERE c.first_name || ' ' || c.last_name = f.customer_name) AS customer_id,
           (SELECT max(p.product_id) FROM model_products p
            WHERE p.product_name = f.product_name) AS product_id
    FROM flat_orders f
)
