WITH ${orderloom.reports.key_account_lines}
SELECT Name, round(sum(amount), 2)::DOUBLE AS Total FROM account_lines GROUP BY Name
