SELECT CAST(coalesce(sum(kwh), 0) AS DECIMAL(28,2)) AS total_kwh,
  CASE WHEN count(kwh) > 0 THEN CAST(sum(kwh) AS DOUBLE) / count(kwh) END AS mean_kwh,
  count(*) AS n_readings
FROM stored_readings
