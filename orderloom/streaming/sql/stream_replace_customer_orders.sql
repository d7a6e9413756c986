WITH ${orderloom.quality.export_source},
${orderloom.quality.checked_records}
SELECT customer_name, place AS list_position, record_no, product_name, ordered_on AS order_date,
       quantity AS quantity_ordered
FROM (SELECT customer_name, max(record_no) AS record_no FROM loadable GROUP BY customer_name)
JOIN positions USING (record_no)
WHERE quantity IS NOT NULL AND ordered_on IS NOT NULL
