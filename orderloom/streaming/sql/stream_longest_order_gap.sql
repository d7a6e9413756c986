WITH ${orderloom.reports.longest_gaps}
SELECT * FROM longest
