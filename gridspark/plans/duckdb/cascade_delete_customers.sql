WITH reading_counts AS (SELECT meter_id, count(*) AS n FROM stored_readings GROUP BY meter_id),
busiest AS (SELECT meter_id FROM reading_counts ORDER BY n DESC, meter_id LIMIT 2),
gone_customers AS (SELECT DISTINCT m.customer_id FROM stored_meters m JOIN busiest b ON m.meter_id = b.meter_id),
gone_meters AS (SELECT meter_id FROM stored_meters WHERE customer_id IN (SELECT customer_id FROM gone_customers)),
counts AS (
  SELECT 'customers' AS "table", (SELECT count(*) FROM stored_customers) AS rows_before,
    (SELECT count(*) FROM stored_customers WHERE customer_id IN (SELECT customer_id FROM gone_customers)) AS rows_removed
  UNION ALL
  SELECT 'meters', (SELECT count(*) FROM stored_meters), (SELECT count(*) FROM gone_meters)
  UNION ALL
  SELECT 'readings', (SELECT count(*) FROM stored_readings),
    (SELECT count(*) FROM stored_readings WHERE meter_id IN (SELECT meter_id FROM gone_meters))
)
SELECT "table", rows_before, rows_removed, rows_before - rows_removed AS rows_after FROM counts
