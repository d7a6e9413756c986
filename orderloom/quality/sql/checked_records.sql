-- From `source`: `places` (every list place of a record), `positions` (those of its product list),
-- its `faults`, and the records that are `loadable` and `complete`.
places AS (
    SELECT record_no,
           unnest(string_split(product_name, ';')) AS product_name,
           unnest(string_split(product_category, ';')) AS product_category,
           unnest(string_split(product_category_description, ';')) AS description,
           unnest(string_split(product_unit_price, ';')) AS price_text,
           unnest(string_split(quantity_ordered, ';')) AS quantity_text,
           unnest(string_split(order_date, ';')) AS date_text,
           unnest(generate_series(1, greatest(len(string_split(product_name, ';')),
                                              len(string_split(product_category, ';'))))) AS place
    FROM source
),
positions AS (
    SELECT *,
           CASE WHEN regexp_full_match(price_text, ' *[+-]?[0-9]{1,9}(\.[0-9]{1,4})? *')
                THEN trim(price_text, ' ')::DECIMAL(18, 4) END AS price,
           CASE WHEN regexp_full_match(quantity_text, ' *[+-]?[0-9]{1,9} *')
                THEN trim(quantity_text, ' ')::BIGINT END AS quantity,
           CASE WHEN regexp_matches(date_text, '^[0-9]{8}') AND NOT starts_with(date_text, '0000')
                THEN try_strptime(left(date_text, 8), '%Y%m%d')::DATE END AS ordered_on
    FROM places
    WHERE product_name IS NOT NULL
),
faults AS (
    SELECT record_no, reason, min(place) AS first_position
    FROM (
        SELECT record_no, place, unnest([
            CASE WHEN product_category IS NULL THEN 'short_category' END,
            CASE WHEN description IS NULL THEN 'short_description' END,
            CASE WHEN price_text IS NULL THEN 'short_price' WHEN price IS NULL THEN 'bad_price' END,
            CASE WHEN quantity_text IS NULL THEN 'short_quantity'
                 WHEN quantity IS NULL THEN 'bad_quantity' END,
            CASE WHEN date_text IS NULL THEN 'short_date'
                 WHEN ordered_on IS NULL THEN 'bad_date' END]) AS reason
        FROM positions
    )
    WHERE reason IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT record_no, 'name_without_space', NULL FROM source WHERE NOT contains(customer_name, ' ')
),
loadable AS (
    SELECT * FROM source WHERE record_no NOT IN (
        SELECT record_no FROM faults WHERE reason NOT IN ('short_quantity', 'short_date'))
),
complete AS (
    SELECT * FROM source WHERE record_no NOT IN (
        SELECT record_no FROM faults WHERE reason <> 'name_without_space')
)
