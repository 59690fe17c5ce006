SELECT date, CAST(sum(CAST(kwh AS DECIMAL(30,6))) AS DOUBLE) / 1000 AS mwh,
  CAST(sum(CAST(hdd AS DECIMAL(30,6))) AS DOUBLE) / count(hdd) AS hdd,
  CASE WHEN month(date) IN (12, 1, 2) THEN 'winter' WHEN month(date) IN (3, 4, 5) THEN 'spring'
       WHEN month(date) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season
FROM analytic WHERE kwh IS NOT NULL GROUP BY date
