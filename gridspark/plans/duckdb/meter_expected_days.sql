WITH latest_terminations AS (
  SELECT meter_id, last_supply_day FROM terminations
  QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY termination_id DESC) = 1
),
supply AS (
  SELECT m.meter_id, greatest(coalesce(m.installed_on, DATE '2024-01-01'), DATE '2024-01-01') AS first_day,
    least(coalesce(t.last_supply_day, DATE '2025-12-31'), DATE '2025-12-31') AS last_day
  FROM stored_meters m LEFT JOIN latest_terminations t USING (meter_id)
),
counted AS (
  SELECT s.meter_id, first_day, last_day, greatest(datediff('day', first_day, last_day) + 1, 0) AS expected_days,
    count(r.date) FILTER (WHERE r.date BETWEEN first_day AND last_day) AS stored_days, count(r.date) AS all_days
  FROM supply s LEFT JOIN stored_readings r USING (meter_id) GROUP BY ALL
)
SELECT meter_id, first_day, last_day, expected_days, stored_days, expected_days - stored_days AS missing_days,
  all_days - stored_days AS outside_days, stored_days / nullif(expected_days, 0) AS stored_share
FROM counted
