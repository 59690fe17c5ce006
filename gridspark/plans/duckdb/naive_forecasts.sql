WITH test AS (SELECT * FROM forecast_frame WHERE date >= DATE '2025-07-01'),
long AS (
  SELECT 'yesterday' AS baseline, mwh, lag1 AS forecast FROM test
  UNION ALL SELECT 'last_week', mwh, lag7 FROM test
)
SELECT baseline, count(*) AS n_days, count(*) FILTER (WHERE mwh = 0) AS n_skipped,
  avg(abs(mwh - forecast)) AS mae, sqrt(avg((mwh - forecast) * (mwh - forecast))) AS rmse,
  100 * avg(CASE WHEN mwh <> 0 THEN abs(mwh - forecast) / mwh END) AS mape
FROM long GROUP BY baseline
