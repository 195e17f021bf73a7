-- Each chart request once, with its bounds as dates.
SELECT DISTINCT request_id, route, coalesce(category, '') AS category, concat(start_text, end_text) AS typed_bounds,
       coalesce(start_text <> '' AND end_text <> '', false) AS ranged,
       CASE WHEN regexp_full_match(start_text, '\d{4}-\d\d?-\d\d?') AND start_text NOT LIKE '0000%'
            THEN try_strptime(start_text, '%Y-%m-%d')::DATE END AS first_day,
       CASE WHEN regexp_full_match(end_text, '\d{4}-\d\d?-\d\d?') AND end_text NOT LIKE '0000%'
            THEN try_strptime(end_text, '%Y-%m-%d')::DATE END AS last_day
FROM report_requests
