WITH sampled AS (
  SELECT m.customer_type, isodow(h.ts) >= 6 AS weekend, hour(h.ts) AS hour, h.kwh
  FROM (SELECT DISTINCT meter_id, ts, kwh FROM hourly_readings) h JOIN stored_meters m ON m.meter_id = h.meter_id
  WHERE h.kwh >= 0 AND isfinite(h.kwh)
),
slots AS (
  SELECT customer_type, weekend, hour
  FROM (SELECT DISTINCT customer_type FROM stored_meters), (VALUES (TRUE), (FALSE)) w(weekend), range(24) h(hour)
),
sums AS (
  SELECT s.*,
    (SELECT coalesce(sum(kwh), 0) FROM sampled x WHERE x.customer_type = s.customer_type AND x.weekend = s.weekend AND x.hour = s.hour) AS own,
    (SELECT coalesce(sum(kwh), 0) FROM sampled x WHERE x.weekend = s.weekend AND x.hour = s.hour) AS kind,
    (SELECT coalesce(sum(kwh), 0) FROM sampled x WHERE x.hour = s.hour) AS any_day
  FROM slots s
),
shares AS (
  SELECT customer_type, weekend, hour, coalesce(
    own / nullif(sum(own) OVER w, 0), kind / nullif(sum(kind) OVER w, 0), any_day / nullif(sum(any_day) OVER w, 0), 1 / 24) AS share
  FROM sums WINDOW w AS (PARTITION BY customer_type, weekend)
)
SELECT m.zone, r.date, CAST(s.hour AS INTEGER) AS hour, sum(CAST(r.kwh AS DOUBLE) * s.share) / 1000 AS mwh
FROM stored_readings r JOIN stored_meters m ON m.meter_id = r.meter_id
JOIN shares s ON s.customer_type = m.customer_type AND s.weekend = (isodow(r.date) >= 6)
GROUP BY ALL
