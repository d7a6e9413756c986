WITH lines AS (
    SELECT * FROM order_details
    UNION ALL BY NAME
    SELECT * EXCLUDE (message_id, sent_at) FROM order_feed
),
cells AS (
    SELECT table_name, cell.key AS column_name, cell.value ->> '$' AS content
    FROM (
        SELECT 'model_regions' AS table_name, to_json(t) AS fields FROM model_regions t
        UNION ALL SELECT 'model_countries', to_json(t) FROM model_countries t
        UNION ALL SELECT 'model_customers', to_json(t) FROM model_customers t
        UNION ALL SELECT 'model_categories', to_json(t) FROM model_categories t
        UNION ALL SELECT 'model_products', to_json(t) FROM model_products t
        UNION ALL SELECT 'order_details', to_json(t) FROM lines t
    ), json_each(fields) cell
),
declared AS (
    SELECT table_name, column_name, ordinal_position = 1 AS is_key
    FROM information_schema.columns
    WHERE table_name IN ('model_regions', 'model_countries', 'model_customers',
                         'model_categories', 'model_products', 'order_details')
),
counts AS (
    SELECT table_name, column_name, count(*) - count(content) AS missing,
           count(content) - count(DISTINCT content) AS repeats
    FROM cells
    GROUP BY ALL
)
SELECT table_name, column_name, 'not_null' AS check_kind, coalesce(missing, 0) AS violations
FROM declared LEFT JOIN counts USING (table_name, column_name)
UNION ALL
SELECT table_name, column_name, 'primary_key', coalesce(repeats, 0)
FROM declared LEFT JOIN counts USING (table_name, column_name)
WHERE is_key
UNION ALL
SELECT 'model_countries', 'region_id', 'foreign_key', count(region_id)
FROM model_countries ANTI JOIN model_regions USING (region_id)
UNION ALL
SELECT 'model_customers', 'country_id', 'foreign_key', count(country_id)
FROM model_customers ANTI JOIN model_countries USING (country_id)
UNION ALL
SELECT 'model_products', 'product_category_id', 'foreign_key', count(product_category_id)
FROM model_products ANTI JOIN model_categories USING (product_category_id)
UNION ALL
SELECT 'order_details', 'customer_id', 'foreign_key', count(customer_id)
FROM lines ANTI JOIN model_customers USING (customer_id)
UNION ALL
SELECT 'order_details', 'product_id', 'foreign_key', count(product_id)
FROM lines ANTI JOIN model_products USING (product_id)
