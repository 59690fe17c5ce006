SELECT 'customers' AS "table", (SELECT count(*) FROM customers) AS rows_read,
  (SELECT count(*) FROM customers) - (SELECT count(*) FROM customer_checked) AS rows_collapsed,
  (SELECT count(*) FROM customer_checked WHERE NOT accepted) AS rows_rejected, CAST(0 AS BIGINT) AS rows_skipped,
  (SELECT count(*) FROM customer_checked WHERE accepted) AS rows_appended
UNION ALL
SELECT 'meters', (SELECT count(*) FROM meters),
  (SELECT count(*) FROM meters) - (SELECT count(*) FROM meter_checked),
  (SELECT count(*) FROM meter_checked WHERE NOT accepted), 0,
  (SELECT count(*) FROM meter_checked WHERE accepted)
UNION ALL
SELECT 'weather', (SELECT count(*) FROM weather),
  (SELECT count(*) FROM weather) - (SELECT count(*) FROM weather_checked),
  (SELECT count(*) FROM weather_checked WHERE NOT accepted), 0,
  (SELECT count(*) FROM weather_checked WHERE accepted)
UNION ALL
SELECT 'daily_readings', (SELECT count(*) FROM daily_readings),
  (SELECT count(*) FROM daily_readings) - (SELECT count(*) FROM reading_checked),
  (SELECT count(*) FROM reading_checked WHERE NOT accepted), 0,
  (SELECT count(*) FROM reading_checked WHERE accepted)
