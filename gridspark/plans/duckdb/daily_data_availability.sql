WITH latest_terminations AS (
  SELECT meter_id, last_supply_day FROM terminations
  QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY termination_id DESC) = 1
),
supply AS (
  SELECT m.meter_id, greatest(coalesce(m.installed_on, DATE '2024-01-01'), DATE '2024-01-01') AS first_day,
    least(coalesce(t.last_supply_day, DATE '2025-12-31'), DATE '2025-12-31') AS last_day
  FROM stored_meters m LEFT JOIN latest_terminations t USING (meter_id)
),
usable AS (
  SELECT meter_id, date, min(delivered_on) AS delivered_on FROM daily_readings
  WHERE regexp_full_match(regexp_replace(kwh, '^\s+|\s+$', '', 'g'), '[0-9]+(\.[0-9]+)?') GROUP BY ALL
),
meter_days AS (
  SELECT CAST(d.range AS DATE) AS date, s.meter_id, u.delivered_on
  FROM range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 DAY) d
  LEFT JOIN supply s ON d.range BETWEEN s.first_day AND s.last_day
  LEFT JOIN usable u ON u.meter_id = s.meter_id AND u.date = d.range
)
SELECT date, count(meter_id) AS n_expected, count(*) FILTER (WHERE delivered_on <= date + 1) AS n_next_day,
  count(*) FILTER (WHERE delivered_on > date + 1) AS n_late,
  count(meter_id) FILTER (WHERE delivered_on IS NULL) AS n_missing,
  count(*) FILTER (WHERE delivered_on <= date + 1) / nullif(count(meter_id), 0) AS share_next_day
FROM meter_days GROUP BY date
