WITH ${orderloom.quality.export_source},
${orderloom.quality.checked_records},
mentions AS (
    SELECT 'country_region' AS conflict_kind, country AS natural_key, region AS said,
           record_no, 1 AS place
    FROM source
    UNION ALL
    SELECT 'product_price', product_name, price::VARCHAR, record_no, place FROM positions
    UNION ALL
    SELECT 'product_category', product_name, product_category, record_no, place FROM positions
    UNION ALL
    SELECT 'category_description', product_category, description, record_no, place
    FROM places
    WHERE product_category IS NOT NULL AND description IS NOT NULL
),
checked AS (
    SELECT *, first_value(said) OVER (
                  PARTITION BY conflict_kind, natural_key ORDER BY record_no, place) AS kept_value
    FROM mentions SEMI JOIN loadable USING (record_no)
)
SELECT conflict_kind, natural_key, kept_value, count(DISTINCT said) AS distinct_values,
       count(*) AS occurrences, count(*) FILTER (said <> kept_value) AS overridden
FROM checked
GROUP BY ALL
HAVING distinct_values > 1
