SELECT Transaction_ID, count(*) FILTER (stage = 'file') AS file_rows,
       count(*) FILTER (stage = 'topic') AS topic_rows, count(*) FILTER (stage = 'store') AS store_rows,
       CASE WHEN file_rows + topic_rows = 0 THEN 'store_only'
            WHEN topic_rows = 0 THEN 'not_published'
            WHEN file_rows = 0 THEN 'not_in_file'
            WHEN store_rows = 0 THEN 'not_stored'
            WHEN file_rows = topic_rows AND topic_rows = store_rows THEN 'ok'
            ELSE 'count_differs' END AS status
FROM (
    SELECT Transaction_ID, 'file' AS stage FROM export_records
    UNION ALL SELECT Transaction_ID, 'topic' FROM decoded_messages
    UNION ALL SELECT Transaction_ID, 'store' FROM stored)
WHERE Transaction_ID IS NOT NULL
GROUP BY Transaction_ID
