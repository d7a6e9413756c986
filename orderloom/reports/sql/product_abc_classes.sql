WITH totals AS (
    SELECT product_id, product_name,
           coalesce(sum(product_unit_price * quantity_ordered), 0) AS amount
    FROM model_products LEFT JOIN order_details USING (product_id)
    GROUP BY ALL
),
running AS (
    SELECT *, sum(greatest(amount, 0)) OVER () AS all_sales,
           sum(amount) OVER (ORDER BY amount DESC) - sum(amount) OVER (PARTITION BY amount) AS above
    FROM totals
)
SELECT product_id, product_name, amount::DOUBLE AS total_sales,
       CASE WHEN amount <= 0 THEN 'none'
            WHEN above * 100 < all_sales * 80 THEN 'A'
            WHEN above * 100 < all_sales * 95 THEN 'B'
            ELSE 'C' END AS sales_class
FROM running
