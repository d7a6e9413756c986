-- Once it has caught up, the stream gives the batch report.
${orderloom.reports.top_customers_per_quarter}
