SELECT sent_on, hour(sent_at) AS sent_hour, count(*) AS messages,
       count(*) FILTER (sent_on - order_date > 7) AS late_messages,
       count(*) FILTER (order_date < date_trunc('quarter', sent_on)) AS earlier_quarter_messages,
       max(sent_on - order_date) AS max_lag_days
FROM (SELECT DISTINCT *, sent_at::DATE AS sent_on FROM order_feed)
GROUP BY ALL
