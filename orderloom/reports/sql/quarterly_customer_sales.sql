WITH ${orderloom.reports.quarterly_amounts}
SELECT Quarter, Year, CustomerID, round(amount)::DOUBLE AS Total
FROM quarterly
ORDER BY Year, Quarter, CustomerID
