WITH ${orderloom.plans.joined_model}
SELECT order_id, customer_name, address, city, country, region, product_name, product_category,
       product_category_description, product_unit_price, quantity_ordered, order_date
FROM joined
