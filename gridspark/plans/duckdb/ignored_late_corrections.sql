WITH firsts AS (
  SELECT meter_id, date, seq AS first_seq, kwh AS first_kwh FROM (
    SELECT *, row_number() OVER (PARTITION BY meter_id, date ORDER BY seq) AS rn FROM daily_readings
  ) WHERE rn = 1
)
SELECT r.meter_id, r.date, r.seq, r.delivered_on, r.kwh, f.first_kwh, f.first_seq,
  CAST(r.delivered_on - r.date AS INTEGER) AS days_late
FROM daily_readings r JOIN firsts f ON r.meter_id = f.meter_id AND r.date = f.date
WHERE r.seq > f.first_seq
  AND regexp_replace(r.kwh, '^\s+|\s+$', '', 'g') IS DISTINCT FROM regexp_replace(f.first_kwh, '^\s+|\s+$', '', 'g')
