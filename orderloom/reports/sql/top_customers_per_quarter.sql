WITH ${orderloom.reports.quarterly_amounts}
SELECT Quarter, Year, CustomerID, round(amount)::DOUBLE AS Total,
       rank() OVER (PARTITION BY Year, Quarter ORDER BY amount DESC) AS CustomerRank
FROM quarterly
QUALIFY CustomerRank <= 5
ORDER BY Year, Quarter, CustomerRank, CustomerID
