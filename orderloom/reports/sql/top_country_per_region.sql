WITH ${orderloom.reports.ranked_countries}
SELECT Region, Country, CountryTotal, TotalRank AS CountryRegionalRank
FROM ranked
WHERE TotalRank = 1
ORDER BY Region, country_id
