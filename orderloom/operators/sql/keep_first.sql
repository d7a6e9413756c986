WITH ${orderloom.quality.export_source},
${orderloom.quality.checked_records}
SELECT product_name, record_no, place AS list_position, product_category, price_text
FROM positions
WHERE product_category IS NOT NULL AND price_text IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_name ORDER BY record_no, place) = 1
