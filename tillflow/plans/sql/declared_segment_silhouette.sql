WITH axes AS (
    SELECT ingest_seq, Customer_Segment, generate_subscripts(features, 1) AS axis, unnest(features) AS x
    FROM segment_points),
clusters AS (
    SELECT Customer_Segment AS cluster, axis, count(*) AS size, avg(x) AS mean, var_pop(x) AS variance
    FROM axes GROUP BY 1, 2),
distances AS (
    SELECT ingest_seq, Customer_Segment, cluster, size, sum((x - mean) ^ 2 + variance) AS distance
    FROM axes JOIN clusters USING (axis) GROUP BY 1, 2, 3, 4),
scores AS (
    SELECT Customer_Segment,
           max(distance * size / nullif(size - 1, 0)) FILTER (cluster = Customer_Segment) AS a,
           min(distance) FILTER (cluster <> Customer_Segment) AS b,
           CASE WHEN b IS NULL THEN NULL WHEN a IS NULL OR a = b THEN 0 ELSE (b - a) / greatest(a, b) END AS score
    FROM distances GROUP BY ingest_seq, Customer_Segment)
SELECT Customer_Segment, count(*) AS row_count, avg(score) AS cluster_silhouette,
       (SELECT avg(score) FROM scores) AS silhouette
FROM scores
GROUP BY Customer_Segment
