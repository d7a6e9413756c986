WITH ${orderloom.quality.export_source},
${orderloom.quality.checked_records},
mentions AS (SELECT * FROM positions SEMI JOIN loadable USING (record_no)),
regions AS (
    SELECT region, max(region_id) AS region_id FROM model_regions GROUP BY region
    UNION ALL
    SELECT region,
           (SELECT coalesce(max(region_id), 0) FROM model_regions) + row_number() OVER (ORDER BY region)
    FROM (SELECT DISTINCT region FROM loadable ANTI JOIN model_regions USING (region))
),
countries AS (
    SELECT country, max(country_id) AS country_id, arg_max(region_id, country_id) AS region_id
    FROM model_countries GROUP BY country
    UNION ALL
    SELECT country,
           (SELECT coalesce(max(country_id), 0) FROM model_countries) + row_number() OVER (ORDER BY country),
           region_id
    FROM (
        SELECT country, arg_min(region, record_no) AS region
        FROM loadable ANTI JOIN model_countries USING (country) GROUP BY country
    ) JOIN regions USING (region)
),
categories AS (
    SELECT product_category, max(product_category_id) AS product_category_id
    FROM model_categories GROUP BY product_category
    UNION ALL
    SELECT product_category,
           (SELECT coalesce(max(product_category_id), 0) FROM model_categories)
               + row_number() OVER (ORDER BY product_category)
    FROM (SELECT DISTINCT product_category FROM mentions ANTI JOIN model_categories USING (product_category))
),
products AS (
    SELECT * FROM model_products QUALIFY product_id = max(product_id) OVER (PARTITION BY product_name)
    UNION ALL
    SELECT (SELECT coalesce(max(product_id), 0) FROM model_products) + row_number() OVER (ORDER BY product_name),
           product_name, price, product_category_id
    FROM (
        SELECT * FROM mentions ANTI JOIN model_products USING (product_name)
        QUALIFY row_number() OVER (PARTITION BY product_name ORDER BY record_no, place) = 1
    ) JOIN categories USING (product_category)
),
latest AS (
    SELECT record_no, address, city, country,
           split_part(customer_name, ' ', 1) AS first_name,
           substr(customer_name, strpos(customer_name, ' ') + 1) AS last_name,
           (SELECT max(c.customer_id) FROM model_customers c
            WHERE c.first_name || ' ' || c.last_name = customer_name) AS stored_id
    FROM loadable QUALIFY record_no = max(record_no) OVER (PARTITION BY customer_name)
),
buyers AS (
    SELECT *, coalesce(stored_id, (SELECT coalesce(max(customer_id), 0) FROM model_customers)
                  + row_number() OVER (PARTITION BY stored_id ORDER BY first_name, last_name)) AS customer_id
    FROM latest
)
SELECT (SELECT coalesce(max(order_id), 0) FROM order_details)
           + row_number() OVER (ORDER BY customer_id, place) AS order_id,
       customer_id, first_name, last_name, address, city, country_id, region_id, product_id,
       product_name, product_unit_price, product_category_id, ordered_on AS order_date,
       quantity AS quantity_ordered
FROM buyers
JOIN countries USING (country)
JOIN mentions USING (record_no)
JOIN products USING (product_name)
WHERE quantity IS NOT NULL AND ordered_on IS NOT NULL
