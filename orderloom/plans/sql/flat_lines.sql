-- From `source`: `flat_lines`, the positions of complete records, with null for empty text.
${orderloom.quality.checked_records},
flat_lines AS (
    SELECT record_no, place AS list_position,
           nullif(customer_name, '') AS customer_name, nullif(address, '') AS address,
           nullif(city, '') AS city, nullif(country, '') AS country, nullif(region, '') AS region,
           nullif(positions.product_name, '') AS product_name,
           nullif(positions.product_category, '') AS product_category,
           nullif(description, '') AS product_category_description,
           price AS product_unit_price, quantity AS quantity_ordered, ordered_on AS order_date
    FROM complete JOIN positions USING (record_no)
)
