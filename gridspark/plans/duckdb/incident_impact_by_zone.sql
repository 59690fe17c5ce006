SELECT zone, month, coalesce(n_incidents, 0) AS n_incidents, coalesce(meters_affected, 0) AS meters_affected,
  coalesce(meter_minutes, 0) AS meter_minutes, coalesce(n_open, 0) AS n_open, demand_mwh,
  1000 * coalesce(n_incidents, 0) / nullif(demand_mwh, 0) AS incidents_per_gwh
FROM (
  SELECT zone, CAST(date_trunc('month', started_at) AS DATE) AS month, count(*) AS n_incidents,
    CAST(sum(meters_affected) AS BIGINT) AS meters_affected,
    CAST(sum(CAST(duration_min AS BIGINT) * meters_affected) AS BIGINT) AS meter_minutes,
    count(*) FILTER (WHERE duration_min IS NULL) AS n_open
  FROM (SELECT DISTINCT * FROM incidents) WHERE zone IS NOT NULL AND started_at IS NOT NULL GROUP BY ALL
)
FULL JOIN (
  SELECT zone, CAST(date_trunc('month', date) AS DATE) AS month, CAST(sum(kwh) AS DOUBLE) / 1000 AS demand_mwh
  FROM stored_readings WHERE zone IS NOT NULL GROUP BY ALL
) USING (zone, month)
