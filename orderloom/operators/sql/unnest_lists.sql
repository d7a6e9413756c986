WITH ${orderloom.quality.export_source},
${orderloom.quality.checked_records}
SELECT record_no, place AS list_position, product_name, quantity_text, date_text
FROM positions
WHERE quantity_text IS NOT NULL AND date_text IS NOT NULL
