WITH monthly AS (
  SELECT month, CAST(sum(CAST(kwh AS DECIMAL(30,6))) AS DOUBLE) / count(kwh) AS mean_kwh
  FROM analytic WHERE kwh IS NOT NULL GROUP BY month
), sides AS (
  SELECT avg(mean_kwh) FILTER (WHERE month IN (12, 1, 2)) AS winter_mean,
         avg(mean_kwh) FILTER (WHERE month IN (6, 7, 8)) AS summer_mean
  FROM monthly
)
SELECT winter_mean, summer_mean,
  CASE WHEN summer_mean <> 0 THEN 100 * (winter_mean / summer_mean - 1) END AS uplift_pct
FROM sides
