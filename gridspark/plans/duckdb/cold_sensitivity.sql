WITH daily AS (
  SELECT heating_type, date, CAST(sum(CAST(kwh AS DECIMAL(30,6))) AS DOUBLE) AS total_kwh,
         CAST(sum(CAST(hdd AS DECIMAL(30,6))) AS DOUBLE) / count(hdd) AS hdd
  FROM analytic WHERE kwh IS NOT NULL AND heating_type IS NOT NULL GROUP BY heating_type, date
)
SELECT heating_type, count(*) AS n_days,
  CASE WHEN stddev_samp(total_kwh) > 0 AND stddev_samp(hdd) > 0
       THEN covar_samp(total_kwh, hdd) / (stddev_samp(total_kwh) * stddev_samp(hdd)) END AS correlation
FROM daily GROUP BY heating_type HAVING count(*) >= 11
