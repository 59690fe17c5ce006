SELECT 'meters' AS child, customer_id AS missing, count(*) AS n_rows FROM meters
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
  GROUP BY customer_id
UNION ALL SELECT 'daily_readings', meter_id, count(*) FROM daily_readings
  WHERE meter_id IS NOT NULL AND meter_id NOT IN (SELECT meter_id FROM meters WHERE meter_id IS NOT NULL) GROUP BY meter_id
UNION ALL SELECT 'hourly_readings', meter_id, count(*) FROM hourly_readings
  WHERE meter_id IS NOT NULL AND meter_id NOT IN (SELECT meter_id FROM meters WHERE meter_id IS NOT NULL) GROUP BY meter_id
UNION ALL SELECT 'fraud_cases', meter_id, count(*) FROM fraud_cases
  WHERE meter_id IS NOT NULL AND meter_id NOT IN (SELECT meter_id FROM meters WHERE meter_id IS NOT NULL) GROUP BY meter_id
