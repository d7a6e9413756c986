WITH ${orderloom.quality.export_source},
${orderloom.quality.checked_records},
versions AS (
    SELECT record_no, customer_name, list_value(*COLUMNS(* EXCLUDE (record_no))) AS fields,
           max(record_no) OVER (PARTITION BY customer_name) AS kept_record_no
    FROM loadable
)
SELECT lost.record_no, lost.customer_name, lost.kept_record_no, count(*) AS dropped_lines,
       sum(price * quantity)::DOUBLE AS dropped_sales, lost.fields = kept.fields AS identical
FROM versions lost
JOIN versions kept ON kept.record_no = lost.kept_record_no AND kept.record_no > lost.record_no
JOIN positions ON positions.record_no = lost.record_no
WHERE quantity IS NOT NULL AND ordered_on IS NOT NULL
GROUP BY ALL
