SELECT CAST(m.month AS INTEGER) AS month, a.mean_kwh, CAST(coalesce(a.n_rows, 0) AS BIGINT) AS n_rows
FROM range(1, 13) AS m(month)
LEFT JOIN (
  SELECT month, CAST(sum(CAST(kwh AS DECIMAL(30,6))) AS DOUBLE) / count(kwh) AS mean_kwh, count(*) AS n_rows
  FROM analytic WHERE kwh IS NOT NULL GROUP BY month
) a ON a.month = m.month
