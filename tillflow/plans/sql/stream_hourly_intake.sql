SELECT to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour_start, count(*) AS messages,
       count(*) FILTER (blank) AS unreadable, count(*) FILTER (epoch(day + 1) <= epoch(sent_at)) AS late,
       coalesce(sum(Total_Amount), 0) AS Total_Amount
FROM decoded_messages
GROUP BY hour_start
