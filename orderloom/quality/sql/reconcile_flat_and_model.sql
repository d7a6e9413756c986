WITH ${orderloom.quality.export_source},
${orderloom.quality.checked_records},
used AS (
    SELECT record_no, region,
           record_no = max(record_no) OVER (PARTITION BY customer_name) AS is_last,
           first_value(region) OVER (PARTITION BY country ORDER BY record_no) AS first_region
    FROM loadable SEMI JOIN complete USING (record_no)
),
lines AS (
    SELECT *, first_value(price) OVER (
                  PARTITION BY product_name ORDER BY record_no, place) AS first_price
    FROM used JOIN positions USING (record_no)
),
own AS (
    SELECT region, sum(price * quantity) AS flat_total,
           sum(price * quantity) FILTER (is_last) AS kept_total,
           sum(first_price * quantity) FILTER (is_last) AS repriced_total
    FROM lines
    GROUP BY region
),
moved AS (
    SELECT first_region AS region, sum(first_price * quantity) FILTER (is_last) AS model_total
    FROM lines
    GROUP BY first_region
)
SELECT region, coalesce(COLUMNS('.*_total'), 0)::DOUBLE FROM own LEFT JOIN moved USING (region)
