SELECT topic_partition, topic_offset, CASE WHEN reason IS NULL THEN 'store' ELSE 'quarantine' END AS destination,
       reason, payload_bytes
FROM (
    SELECT *, coalesce(octet_length(payload), 0)::INT AS payload_bytes,
           CASE WHEN payload_bytes = 0 THEN 'empty'
                WHEN blank THEN 'unreadable'
                WHEN Transaction_ID IS NULL THEN 'no_transaction_id'
                WHEN day IS NULL THEN 'no_day'
                WHEN Total_Amount IS NULL THEN 'no_amount' END AS reason
    FROM decoded_messages)
