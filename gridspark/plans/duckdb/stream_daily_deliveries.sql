WITH d_kept AS (
  SELECT meter_id, date, kwh AS raw_kwh, zone, delivered_on, seq
  FROM (SELECT *, row_number() OVER (PARTITION BY delivered_on, meter_id, date ORDER BY seq) AS rn FROM daily_readings)
  WHERE rn = 1
),
d_parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(regexp_replace(raw_kwh, '^\s+|\s+$', '', 'g'), '[0-9]+(\.[0-9]+)?')
         THEN CAST(regexp_replace(raw_kwh, '^\s+|\s+$', '', 'g') AS DECIMAL(28,9)) END AS value
  FROM d_kept
),
d_missing AS (
  SELECT delivered_on, meter_id, zone, count(*) AS pair_missing FROM d_parsed WHERE value IS NULL
  GROUP BY delivered_on, meter_id, zone
),
d_meter_totals AS (
  SELECT delivered_on, meter_id, sum(value) AS meter_sum, count(*) AS meter_valid
  FROM d_parsed WHERE value IS NOT NULL GROUP BY delivered_on, meter_id
),
d_zone_totals AS (
  SELECT delivered_on, zone, sum(value) AS zone_sum, count(*) AS zone_valid
  FROM d_parsed WHERE value IS NOT NULL AND zone IS NOT NULL GROUP BY delivered_on, zone
),
d_all_totals AS (
  SELECT delivered_on, sum(value) AS all_sum, count(*) AS all_valid
  FROM d_parsed WHERE value IS NOT NULL GROUP BY delivered_on
),
d_level_meter AS (
  SELECT p.*, coalesce(m.meter_valid, 0) > 0 AS has_m,
    CASE WHEN m.meter_valid > 0 THEN CAST(m.meter_sum AS DOUBLE) / m.meter_valid END AS mean_m
  FROM d_missing p LEFT JOIN d_meter_totals m ON p.delivered_on = m.delivered_on AND p.meter_id = m.meter_id
),
d_after_meter AS (
  SELECT *, CASE WHEN has_m THEN pair_missing * mean_m ELSE 0 END AS add1,
         CASE WHEN has_m THEN pair_missing ELSE 0 END AS n_add1
  FROM d_level_meter
),
d_zone_means AS (
  SELECT f.delivered_on, f.zone,
    CASE WHEN coalesce(t.zone_valid, 0) + f.zn > 0
         THEN (CAST(coalesce(t.zone_sum, 0) AS DOUBLE) + f.za) / (coalesce(t.zone_valid, 0) + f.zn) END AS mean_z
  FROM (SELECT delivered_on, zone, sum(add1) AS za, sum(n_add1) AS zn FROM d_after_meter WHERE zone IS NOT NULL
        GROUP BY delivered_on, zone) f
  LEFT JOIN d_zone_totals t ON f.delivered_on = t.delivered_on AND f.zone = t.zone
),
d_after_zone AS (
  SELECT a.*, z.mean_z, (NOT a.has_m) AND a.zone IS NOT NULL AND z.mean_z IS NOT NULL AS use_z
  FROM d_after_meter a LEFT JOIN d_zone_means z ON a.delivered_on = z.delivered_on AND a.zone = z.zone
),
d_overall AS (
  SELECT f.delivered_on,
    CASE WHEN coalesce(t.all_valid, 0) + f.gn > 0
         THEN (CAST(coalesce(t.all_sum, 0) AS DOUBLE) + f.ga) / (coalesce(t.all_valid, 0) + f.gn) END AS mean_g
  FROM (SELECT delivered_on, sum(add1) + sum(CASE WHEN use_z THEN pair_missing * mean_z ELSE 0 END) AS ga,
               sum(n_add1) + sum(CASE WHEN use_z THEN pair_missing ELSE 0 END) AS gn
        FROM d_after_zone GROUP BY delivered_on) f
  LEFT JOIN d_all_totals t ON f.delivered_on = t.delivered_on
),
d_fills AS (
  SELECT a.delivered_on, a.meter_id, a.zone,
    CAST(round(CAST(CASE WHEN a.has_m THEN a.mean_m WHEN a.use_z THEN a.mean_z ELSE coalesce(o.mean_g, 0) END AS DECIMAL(28,9)), 2)
         AS DECIMAL(12,2)) AS fill
  FROM d_after_zone a JOIN d_overall o ON a.delivered_on = o.delivered_on
),
d_cleaned AS (
  SELECT meter_id, date, CAST(round(value, 2) AS DECIMAL(12,2)) AS kwh, zone, delivered_on FROM d_parsed WHERE value IS NOT NULL
  UNION ALL
  SELECT p.meter_id, p.date, f.fill, p.zone, p.delivered_on
  FROM d_parsed p LEFT JOIN d_fills f
    ON p.delivered_on = f.delivered_on AND p.meter_id = f.meter_id AND p.zone IS NOT DISTINCT FROM f.zone
  WHERE p.value IS NULL
),
d_valid AS (
  SELECT r.* FROM d_cleaned r
  WHERE r.meter_id IS NOT NULL AND length(r.meter_id) <= 12
    AND EXISTS (SELECT 1 FROM stored_meters m WHERE m.meter_id = r.meter_id)
    AND (r.zone IS NULL OR r.zone IN ('Lac-Nord', 'Haute-Ville', 'Plaine-Est', 'Quai-Sud', 'Docks', 'Bois-Ouest', 'Vieux-Moulin', 'Campus-Tech'))
    AND NOT coalesce(r.kwh > 999999.99, FALSE)
)
SELECT meter_id, date, CAST(kwh AS DECIMAL(8,2)) AS kwh, zone, delivered_on
FROM (SELECT *, row_number() OVER (PARTITION BY meter_id, date ORDER BY delivered_on) AS rn FROM d_valid)
WHERE rn = 1
