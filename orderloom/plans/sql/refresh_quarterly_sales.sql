WITH merged AS (${orderloom.plans.merge_order_feed}),
totals AS (
    SELECT customer_id, date_trunc('quarter', order_date)::DATE AS quarter_start,
           coalesce(sum(product_unit_price * quantity_ordered) FILTER (is_old), 0) AS old_total,
           coalesce(sum(product_unit_price * quantity_ordered) FILTER (NOT is_old), 0) AS new_total
    FROM (
        SELECT *, true AS is_old FROM order_details
        UNION ALL BY NAME
        SELECT *, false AS is_old FROM merged
    )
    JOIN model_products USING (product_id)
    GROUP BY ALL
)
SELECT customer_id, quarter_start, old_total::DOUBLE AS old_total, new_total::DOUBLE AS new_total
FROM totals
WHERE totals.old_total <> totals.new_total
