SELECT nullif(COLUMNS(* EXCLUDE (product_unit_price, quantity_ordered, order_date)), ''),
       product_unit_price, quantity_ordered, order_date
FROM flat_orders
