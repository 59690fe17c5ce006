SELECT zone, date, CAST(sum(CAST(kwh AS DECIMAL(30,6))) AS DOUBLE) / 1000 AS mwh,
  CAST(sum(CAST(temp_mean AS DECIMAL(30,6))) AS DOUBLE) / count(temp_mean) AS temp,
  CAST(sum(CAST(hdd AS DECIMAL(30,6))) AS DOUBLE) / count(hdd) AS hdd,
  CAST(month(date) AS INTEGER) AS month, CAST(isodow(date) - 1 AS INTEGER) AS weekday,
  CAST(CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS weekend,
  count(DISTINCT meter_id) AS n_meters
FROM analytic WHERE kwh IS NOT NULL AND zone IS NOT NULL GROUP BY zone, date
