WITH marked AS (
  SELECT meter_id, date, kwh,
    kwh IS DISTINCT FROM lag(kwh) OVER (PARTITION BY meter_id ORDER BY date) AS starts
  FROM measured_readings WHERE kwh IS NOT NULL
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY meter_id ORDER BY date) AS run FROM marked
),
sized AS (SELECT *, count(*) OVER (PARTITION BY meter_id, run) AS n FROM numbered),
usual AS (
  SELECT meter_id, max(date) AS last_reading, avg(CAST(kwh AS DOUBLE)) FILTER (WHERE n < 3) AS usual_kwh
  FROM sized GROUP BY meter_id
)
SELECT s.meter_id, m.zone, m.customer_type, min(s.date) AS first_day, max(s.date) AS last_day, count(*) AS n_readings,
  any_value(s.kwh) AS kwh, any_value(u.usual_kwh) AS usual_kwh, max(s.date) = any_value(u.last_reading) AS ongoing
FROM sized s JOIN usual u USING (meter_id) JOIN stored_meters m ON m.meter_id = s.meter_id
WHERE s.n >= 3 GROUP BY s.meter_id, s.run, m.zone, m.customer_type
