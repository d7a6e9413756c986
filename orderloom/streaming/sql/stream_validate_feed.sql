SELECT DISTINCT message_id, order_id,
       CASE WHEN order_id IS NULL OR customer_id IS NULL OR product_id IS NULL
                 OR order_date IS NULL OR quantity_ordered IS NULL THEN 'missing_value'
            WHEN customer_id NOT IN (SELECT customer_id FROM model_customers)
                THEN 'unknown_customer'
            WHEN product_id NOT IN (SELECT product_id FROM model_products) THEN 'unknown_product'
            ELSE 'accepted' END AS verdict
FROM order_feed
