SELECT topic_partition, min(topic_offset) AS first_offset, max(topic_offset) AS last_offset,
       count(*) FILTER (NOT blank) AS stored_rows, count(*) FILTER (blank) AS dropped_messages,
       coalesce(sum(Total_Amount), 0) AS stored_amount
FROM decoded_messages
GROUP BY topic_partition
