SELECT product_id, count(*) AS estimated_lines, (sum(count(*)) OVER ())::BIGINT AS all_lines
FROM order_details
GROUP BY product_id
QUALIFY estimated_lines * 200 >= all_lines
