-- `winners`: the latest valid feed message of each order line.
winners AS (
    SELECT *
    FROM order_feed
    WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND quantity_ordered IS NOT NULL
      AND customer_id IN (SELECT customer_id FROM model_customers)
      AND product_id IN (SELECT product_id FROM model_products)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sent_at DESC, message_id DESC) = 1
)
