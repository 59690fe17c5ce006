WITH drops AS (
  SELECT r.meter_id, r.date, m.customer_type,
    CASE WHEN row_number() OVER w > 96
         THEN avg(CAST(kwh AS DOUBLE)) OVER (PARTITION BY r.meter_id ORDER BY r.date ROWS 6 PRECEDING)
              / nullif(avg(CAST(kwh AS DOUBLE)) OVER (PARTITION BY r.meter_id ORDER BY r.date ROWS BETWEEN 96 PRECEDING AND 7 PRECEDING), 0)
    END AS drop_ratio
  FROM measured_readings r JOIN stored_meters m ON r.meter_id = m.meter_id
  WINDOW w AS (PARTITION BY r.meter_id ORDER BY r.date)
),
peers AS (SELECT date, customer_type, median(drop_ratio) AS peer_drop FROM drops GROUP BY ALL),
compared AS (
  SELECT d.*, p.peer_drop, round(drop_ratio / nullif(peer_drop, 0), 6) AS relative_drop
  FROM drops d JOIN peers p USING (date, customer_type)
),
edges AS (
  SELECT *, coalesce(relative_drop < 0.5, FALSE) AS now,
    lag(coalesce(relative_drop < 0.5, FALSE), 1, FALSE) OVER (PARTITION BY meter_id ORDER BY date) AS before
  FROM compared
)
SELECT meter_id, date, drop_ratio AS "drop", peer_drop, relative_drop,
  (SELECT min(detected_on) FROM fraud_cases c WHERE c.meter_id = e.meter_id AND c.detected_on >= e.date) AS detected_on,
  datediff('day', date, (SELECT min(detected_on) FROM fraud_cases c WHERE c.meter_id = e.meter_id AND c.detected_on >= e.date)) AS days_earlier
FROM edges e WHERE now AND NOT before
