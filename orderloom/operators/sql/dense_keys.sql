SELECT order_id, customer_id, row_number() OVER (ORDER BY customer_id, order_id) AS dense_id
FROM order_details
