WITH summaries AS (
    SELECT 'model_regions' AS table_name, to_json(t) AS figures
    FROM (SELECT [count(*)::TEXT, min(COLUMNS(*))::TEXT, max(COLUMNS(*))::TEXT]
          FROM model_regions) t
    UNION ALL
    SELECT 'model_countries', to_json(t)
    FROM (SELECT [count(*)::TEXT, min(COLUMNS(*))::TEXT, max(COLUMNS(*))::TEXT]
          FROM model_countries) t
    UNION ALL
    SELECT 'model_customers', to_json(t)
    FROM (SELECT [count(*)::TEXT, min(COLUMNS(*))::TEXT, max(COLUMNS(*))::TEXT]
          FROM model_customers) t
    UNION ALL
    SELECT 'model_categories', to_json(t)
    FROM (SELECT [count(*)::TEXT, min(COLUMNS(*))::TEXT, max(COLUMNS(*))::TEXT]
          FROM model_categories) t
    UNION ALL
    SELECT 'model_products', to_json(t)
    FROM (SELECT [count(*)::TEXT, min(COLUMNS(*))::TEXT, max(COLUMNS(*))::TEXT]
          FROM model_products) t
    UNION ALL
    SELECT 'order_details', to_json(t)
    FROM (SELECT [count(*)::TEXT, min(COLUMNS(*))::TEXT, max(COLUMNS(*))::TEXT]
          FROM order_details) t
)
SELECT table_name, cell.key AS column_name, (cell.value ->> 0)::BIGINT AS row_count,
       cell.value ->> 1 AS min_value, cell.value ->> 2 AS max_value
FROM summaries, json_each(figures) cell
