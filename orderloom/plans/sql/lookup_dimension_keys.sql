SELECT dimension, natural_key, max(id) AS surrogate_id
FROM (
    SELECT 'Region' AS dimension, region AS natural_key, region_id AS id FROM model_regions
    UNION ALL SELECT 'Country', country, country_id FROM model_countries
    UNION ALL SELECT 'ProductCategory', product_category, product_category_id FROM model_categories
    UNION ALL SELECT 'Product', product_name, product_id FROM model_products
)
GROUP BY ALL
