WITH ${orderloom.quality.winning_messages}
SELECT order_id, customer_id, product_id, order_date, quantity_ordered, message_id FROM winners
UNION ALL
SELECT *, NULL FROM order_details ANTI JOIN winners USING (order_id)
