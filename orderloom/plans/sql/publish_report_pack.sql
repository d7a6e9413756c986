SELECT 'customer_order_lines' AS report, count(*) AS row_count,
       sum(Total::TEXT::DECIMAL(38, 2))::DOUBLE AS value_sum
FROM (${orderloom.reports.customer_order_lines})
UNION ALL
SELECT 'customer_total' AS report, count(*) AS row_count,
       sum(Total::TEXT::DECIMAL(38, 2))::DOUBLE AS value_sum
FROM (${orderloom.reports.customer_total})
UNION ALL
SELECT 'sales_by_customer' AS report, count(*) AS row_count,
       sum(Total::TEXT::DECIMAL(38, 2))::DOUBLE AS value_sum
FROM (${orderloom.reports.sales_by_customer})
UNION ALL
SELECT 'sales_by_region' AS report, count(*) AS row_count,
       sum(Total::TEXT::DECIMAL(38, 2))::DOUBLE AS value_sum
FROM (${orderloom.reports.sales_by_region})
UNION ALL
SELECT 'sales_by_country' AS report, count(*) AS row_count,
       sum(Total::TEXT::DECIMAL(38, 2))::DOUBLE AS value_sum
FROM (${orderloom.reports.sales_by_country})
UNION ALL
SELECT 'country_rank_in_region' AS report, count(*) AS row_count,
       sum(CountryTotal::TEXT::DECIMAL(38, 2))::DOUBLE AS value_sum
FROM (${orderloom.reports.country_rank_in_region})
UNION ALL
SELECT 'top_country_per_region' AS report, count(*) AS row_count,
       sum(CountryTotal::TEXT::DECIMAL(38, 2))::DOUBLE AS value_sum
FROM (${orderloom.reports.top_country_per_region})
UNION ALL
SELECT 'quarterly_customer_sales' AS report, count(*) AS row_count,
       sum(Total::TEXT::DECIMAL(38, 2))::DOUBLE AS value_sum
FROM (${orderloom.reports.quarterly_customer_sales})
UNION ALL
SELECT 'top_customers_per_quarter' AS report, count(*) AS row_count,
       sum(Total::TEXT::DECIMAL(38, 2))::DOUBLE AS value_sum
FROM (${orderloom.reports.top_customers_per_quarter})
UNION ALL
SELECT 'month_sales_rank' AS report, count(*) AS row_count,
       sum(Total::TEXT::DECIMAL(38, 2))::DOUBLE AS value_sum
FROM (${orderloom.reports.month_sales_rank})
UNION ALL
SELECT 'longest_order_gap' AS report, count(*) AS row_count,
       sum(MaxDaysWithoutOrder::TEXT::DECIMAL(38, 2))::DOUBLE AS value_sum
FROM (${orderloom.reports.longest_order_gap})
