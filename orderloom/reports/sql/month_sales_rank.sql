WITH ${orderloom.reports.priced_lines}
SELECT monthname(order_date) AS Month, sum(round(amount))::DOUBLE AS Total,
       rank() OVER (ORDER BY sum(round(amount)) DESC) AS TotalRank
FROM priced
GROUP BY month(order_date), monthname(order_date)
ORDER BY TotalRank, month(order_date)
