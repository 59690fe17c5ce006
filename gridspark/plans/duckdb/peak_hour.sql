WITH meter_types AS (SELECT DISTINCT meter_id, customer_type FROM analytic),
curve AS (
  SELECT hour(h.ts) AS hour, p.customer_type,
    CAST(sum(CAST(h.kwh AS DECIMAL(30,6))) AS DOUBLE) / count(h.kwh) AS mean_kwh
  FROM hourly_readings h JOIN meter_types p ON h.meter_id = p.meter_id
  WHERE p.customer_type IS NOT NULL GROUP BY hour(h.ts), p.customer_type
)
SELECT CAST(hour AS INTEGER) AS hour, sum(mean_kwh) AS load
FROM curve GROUP BY hour HAVING sum(mean_kwh) IS NOT NULL
ORDER BY load DESC, hour LIMIT 1
