-- From `source`: the six tables of the model, each named `built_...`.
${orderloom.quality.checked_records},
built_regions AS (
    SELECT row_number() OVER (ORDER BY region) AS RegionID, region AS Region
    FROM (SELECT DISTINCT region FROM loadable)
),
built_countries AS (
    SELECT row_number() OVER (ORDER BY country) AS CountryID, country AS Country, RegionID
    FROM (SELECT country, arg_min(region, record_no) AS region FROM loadable GROUP BY country)
    JOIN built_regions USING (region)
),
numbered_records AS (
    SELECT row_number() OVER (ORDER BY FirstName, LastName, record_no) AS CustomerID, *,
           record_no = max(record_no) OVER (PARTITION BY customer_name) AS is_last
    FROM (
        SELECT record_no, customer_name, address, city, country,
               split_part(customer_name, ' ', 1) AS FirstName,
               substr(customer_name, strpos(customer_name, ' ') + 1) AS LastName
        FROM loadable
    )
),
built_customers AS (
    SELECT CustomerID, FirstName, LastName, address AS Address, city AS City, CountryID
    FROM numbered_records JOIN built_countries USING (country)
),
built_categories AS (
    SELECT row_number() OVER (ORDER BY product_category) AS ProductCategoryID,
           product_category AS ProductCategory,
           first(description ORDER BY record_no, place) AS ProductCategoryDescription
    FROM places SEMI JOIN loadable USING (record_no)
    WHERE product_category IS NOT NULL AND description IS NOT NULL
    GROUP BY product_category
),
built_products AS (
    SELECT row_number() OVER (ORDER BY product_name) AS ProductID, product_name AS ProductName,
           price AS ProductUnitPrice, ProductCategoryID
    FROM (
        SELECT * FROM positions SEMI JOIN loadable USING (record_no)
        QUALIFY row_number() OVER (PARTITION BY product_name ORDER BY record_no, place) = 1
    )
    JOIN built_categories ON ProductCategory = product_category
),
built_lines AS (
    SELECT row_number() OVER (ORDER BY CustomerID, place) AS OrderID, CustomerID, ProductID,
           ordered_on AS OrderDate, quantity AS QuantityOrdered
    FROM numbered_records
    JOIN positions USING (record_no)
    JOIN built_products ON ProductName = product_name
    WHERE is_last AND quantity IS NOT NULL AND ordered_on IS NOT NULL
)
