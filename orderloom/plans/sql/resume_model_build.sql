WITH ${orderloom.quality.export_source},
${orderloom.plans.built_model}
SELECT 'Region' AS table_name, count(*) AS row_count, max(RegionID) AS max_id,
       1::BIGINT AS built_in_run
FROM built_regions
UNION ALL SELECT 'Country', count(*), max(CountryID), 1 FROM built_countries
UNION ALL SELECT 'Customer', count(*), max(CustomerID), 1 FROM built_customers
UNION ALL SELECT 'ProductCategory', count(*), max(ProductCategoryID), 2 FROM built_categories
UNION ALL SELECT 'Product', count(*), max(ProductID), 2 FROM built_products
UNION ALL SELECT 'OrderDetail', count(*), max(OrderID), 2 FROM built_lines
