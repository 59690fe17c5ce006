SELECT CAST(m.month AS INTEGER) AS month, a.mwh
FROM range(1, 13) AS m(month)
LEFT JOIN (
  SELECT month, CAST(sum(CAST(kwh AS DECIMAL(30,6))) AS DOUBLE) / 1000 AS mwh
  FROM analytic WHERE kwh IS NOT NULL GROUP BY month
) a ON a.month = m.month
