SELECT 'customers' AS "table", customer_id AS key_value, sum(n) AS n_rows, count(*) AS n_versions FROM (
  SELECT customer_id, count(*) AS n FROM customers WHERE customer_id IS NOT NULL
  GROUP BY customer_id, segment, town, postal_code, joined_on, household_size, floor_area_m2
) GROUP BY customer_id HAVING sum(n) > 1
UNION ALL
SELECT 'meters', meter_id, sum(n), count(*) FROM (
  SELECT meter_id, count(*) AS n FROM meters WHERE meter_id IS NOT NULL
  GROUP BY meter_id, customer_id, zone, customer_type, kva, heating_type, meter_type, installed_on, status
) GROUP BY meter_id HAVING sum(n) > 1
UNION ALL
SELECT 'weather', CAST(date AS VARCHAR) || '|' || zone, sum(n), count(*) FROM (
  SELECT date, zone, count(*) AS n FROM weather WHERE date IS NOT NULL AND zone IS NOT NULL
  GROUP BY date, zone, temp_mean, temp_min, temp_max
) GROUP BY date, zone HAVING sum(n) > 1
UNION ALL
SELECT 'daily_readings', meter_id || '|' || CAST(date AS VARCHAR), sum(n), count(*) FROM (
  SELECT meter_id, date, count(*) AS n FROM daily_readings WHERE meter_id IS NOT NULL AND date IS NOT NULL
  GROUP BY meter_id, date, kwh, zone
) GROUP BY meter_id, date HAVING sum(n) > 1
