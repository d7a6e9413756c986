WITH ${orderloom.reports.quarterly_amounts},
${orderloom.reports.good_figures},
targets AS (
    SELECT *
    FROM figures
    WHERE regexp_full_match(Quarter, 'Q[1-4]')
    QUALIFY line_no = max(line_no) OVER (PARTITION BY Year, Quarter, CustomerID)
)
SELECT Year, Quarter, CustomerID, round(amount)::DOUBLE AS Total, planned::DOUBLE AS Target,
       (round(amount)::DECIMAL(34, 4) - planned)::DOUBLE AS Difference
FROM quarterly FULL JOIN targets USING (Year, Quarter, CustomerID)
