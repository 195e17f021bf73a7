SELECT first_status, last_status, count(*) AS orders, sum(sightings)::BIGINT AS row_count
FROM (
    SELECT arg_min(Order_Status, ingest_seq) AS first_status, arg_max(Order_Status, ingest_seq) AS last_status,
           count(*) AS sightings
    FROM stored
    WHERE Transaction_ID IS NOT NULL AND Order_Status IS NOT NULL
    GROUP BY Transaction_ID)
GROUP BY first_status, last_status
