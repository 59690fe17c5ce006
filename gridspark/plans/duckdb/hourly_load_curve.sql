WITH meter_types AS (SELECT DISTINCT meter_id, customer_type FROM analytic)
SELECT CAST(hour(h.ts) AS INTEGER) AS hour, p.customer_type,
  CAST(sum(CAST(h.kwh AS DECIMAL(30,6))) AS DOUBLE) / count(h.kwh) AS mean_kwh, count(h.kwh) AS n_rows
FROM hourly_readings h JOIN meter_types p ON h.meter_id = p.meter_id
WHERE p.customer_type IS NOT NULL
GROUP BY hour(h.ts), p.customer_type
