-- `priced`: the order lines whose product exists, with their exact amount.
priced AS (
    SELECT *, product_unit_price * quantity_ordered AS amount
    FROM order_details JOIN model_products USING (product_id)
)
