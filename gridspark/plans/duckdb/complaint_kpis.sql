WITH totals AS (
  SELECT count(*) AS n_complaints,
    CAST(sum(CAST(satisfaction AS DECIMAL(30,6))) AS DOUBLE) / count(satisfaction) AS mean_satisfaction,
    count(*) FILTER (WHERE satisfaction <= 2) AS low
  FROM complaints
), top AS (
  SELECT channel AS top_channel, count(*) AS top_channel_count FROM complaints WHERE channel IS NOT NULL
  GROUP BY channel ORDER BY count(*) DESC, channel LIMIT 1
)
SELECT n_complaints, mean_satisfaction,
  CASE WHEN n_complaints > 0 THEN 100.0 * low / n_complaints END AS pct_dissatisfied, top_channel, top_channel_count
FROM totals LEFT JOIN top ON TRUE
