-- `joined`: the order lines whose five dimensions all exist, with every column of those.
joined AS (
    SELECT *, first_name || ' ' || last_name AS customer_name
    FROM order_details
    JOIN model_customers USING (customer_id)
    JOIN model_countries USING (country_id)
    JOIN model_regions USING (region_id)
    JOIN model_products USING (product_id)
    JOIN model_categories USING (product_category_id)
)
