WITH dated AS (
    SELECT *, min(day) OVER (PARTITION BY Customer_ID) AS first_day
    FROM stored
    WHERE Customer_ID IS NOT NULL AND day IS NOT NULL),
months AS (
    SELECT strftime(first_day, '%Y-%m') AS cohort_month, date_diff('month', first_day, day)::INTEGER AS months_since,
           count(DISTINCT Customer_ID) AS active_customers, coalesce(sum(Total_Amount), 0) AS Total_Amount
    FROM dated
    GROUP BY ALL)
SELECT cohort_month, months_since, max(active_customers) OVER (PARTITION BY cohort_month) AS cohort_customers,
       active_customers, active_customers / cohort_customers AS retention, Total_Amount
FROM months
