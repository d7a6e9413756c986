WITH ${orderloom.reports.ranked_countries}
SELECT Region, Country, CountryTotal, TotalRank
FROM ranked
ORDER BY Region, TotalRank, country_id
