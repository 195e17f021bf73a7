SELECT request_id, route,
       CASE WHEN NOT ranged THEN CASE WHEN typed_bounds = '' THEN 'none' ELSE 'lone_bound' END
            WHEN first_day IS NULL OR last_day IS NULL THEN 'unreadable'
            WHEN first_day > last_day THEN 'reversed'
            ELSE 'applied' END AS range_outcome,
       CASE WHEN category = '' THEN 'none'
            WHEN route <> 'historical_sales' THEN 'ignored'
            WHEN category IN (SELECT Product_Type FROM retail_transactions) THEN 'applied'
            WHEN category IN (SELECT Product_Category FROM retail_transactions) THEN 'product_category'
            ELSE 'unknown' END AS filter_outcome
FROM chart_requests
