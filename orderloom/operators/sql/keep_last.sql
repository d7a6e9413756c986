SELECT customer_name, record_no, count(*) OVER (PARTITION BY customer_name) AS versions,
       * EXCLUDE (customer_name, record_no)
FROM (SELECT * REPLACE (coalesce(customer_name, '') AS customer_name) FROM export_records)
QUALIFY record_no = max(record_no) OVER (PARTITION BY customer_name)
