SELECT meter_id, min(date) AS first_day, max(date) AS last_day, count(DISTINCT date) AS days_stored,
  CAST(datediff('day', min(date), max(date)) + 1 - count(DISTINCT date) AS BIGINT) AS days_missing,
  count(DISTINCT date) / (datediff('day', min(date), max(date)) + 1) AS stored_share
FROM stored_readings WHERE meter_id IS NOT NULL GROUP BY meter_id
