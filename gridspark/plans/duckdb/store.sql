-- The store after one nightly ingest into empty tables, restated over the delivered tables.
-- Cleaned readings: first arrival per (meter_id, date); invalid energy filled by the meter,
-- zone-text and overall cascade, each mean including the earlier fills.
kept AS (
  SELECT meter_id, date, kwh AS raw_kwh, zone, delivered_on, seq
  FROM (SELECT *, row_number() OVER (PARTITION BY meter_id, date ORDER BY seq) AS rn FROM daily_readings)
  WHERE rn = 1
),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(regexp_replace(raw_kwh, '^\s+|\s+$', '', 'g'), '[0-9]+(\.[0-9]+)?')
         THEN CAST(regexp_replace(raw_kwh, '^\s+|\s+$', '', 'g') AS DECIMAL(28,9)) END AS value
  FROM kept
),
pairs AS (
  SELECT meter_id, zone, sum(value) AS pair_sum, count(value) AS pair_valid,
         count(*) FILTER (WHERE value IS NULL) AS pair_missing
  FROM parsed GROUP BY meter_id, zone
),
meter_totals AS (
  SELECT meter_id, sum(pair_sum) AS meter_sum, sum(pair_valid) AS meter_valid FROM pairs GROUP BY meter_id
),
level_meter AS (
  SELECT p.*, m.meter_valid > 0 AS has_m,
    CASE WHEN m.meter_valid > 0 THEN CAST(m.meter_sum AS DOUBLE) / CAST(m.meter_valid AS DOUBLE) END AS mean_m
  FROM pairs p JOIN meter_totals m USING (meter_id)
),
after_meter AS (
  SELECT *, CAST(pair_sum AS DOUBLE) + CASE WHEN has_m THEN pair_missing * mean_m ELSE 0 END AS s1,
         pair_valid + CASE WHEN has_m THEN pair_missing ELSE 0 END AS n1
  FROM level_meter
),
zone_means AS (
  SELECT zone, CASE WHEN sum(n1) > 0 THEN sum(s1) / CAST(sum(n1) AS DOUBLE) END AS mean_z
  FROM after_meter WHERE zone IS NOT NULL GROUP BY zone
),
after_zone AS (
  SELECT a.*, z.mean_z, (NOT a.has_m) AND z.mean_z IS NOT NULL AS use_z,
    a.s1 + CASE WHEN (NOT a.has_m) AND z.mean_z IS NOT NULL THEN a.pair_missing * z.mean_z ELSE 0 END AS s2,
    a.n1 + CASE WHEN (NOT a.has_m) AND z.mean_z IS NOT NULL THEN a.pair_missing ELSE 0 END AS n2
  FROM after_meter a LEFT JOIN zone_means z ON a.zone = z.zone
),
overall_mean AS (
  SELECT CASE WHEN sum(n2) > 0 THEN sum(s2) / CAST(sum(n2) AS DOUBLE) END AS mean_g FROM after_zone
),
fills AS (
  SELECT meter_id, zone,
    CAST(round(CAST(CASE WHEN has_m THEN mean_m WHEN use_z THEN mean_z ELSE coalesce(mean_g, 0) END AS DECIMAL(28,9)), 2)
         AS DECIMAL(12,2)) AS fill,
    CASE WHEN has_m THEN 1 WHEN use_z THEN 2 WHEN mean_g IS NOT NULL THEN 3 ELSE 4 END AS level
  FROM after_zone, overall_mean
  WHERE pair_missing > 0
),
cleaned_readings AS (
  SELECT meter_id, date, CAST(round(value, 2) AS DECIMAL(12,2)) AS kwh, zone, FALSE AS imputed, 0 AS level,
         raw_kwh, delivered_on, seq
  FROM parsed WHERE value IS NOT NULL
  UNION ALL
  SELECT p.meter_id, p.date, f.fill, p.zone, TRUE, f.level, p.raw_kwh, p.delivered_on, p.seq
  FROM parsed p LEFT JOIN fills f ON p.meter_id = f.meter_id AND p.zone IS NOT DISTINCT FROM f.zone
  WHERE p.value IS NULL
),
-- Customers: identical repeats once; rows breaking a rule or sharing a key with another row rejected.
customer_rows AS (SELECT DISTINCT * FROM customers),
customer_conflicts AS (
  SELECT customer_id FROM customer_rows WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
),
customer_checked AS (
  SELECT c.*, (
      c.customer_id IS NOT NULL AND length(c.customer_id) <= 10
      AND coalesce(c.segment IN ('particulier', 'petit_pro', 'entreprise', 'collectivite'), FALSE)
      AND c.town IS NOT NULL AND length(c.town) <= 50
      AND c.postal_code IS NOT NULL AND length(c.postal_code) <= 10
      AND (c.household_size IS NULL OR c.household_size BETWEEN 1 AND 5)
      AND NOT EXISTS (SELECT 1 FROM customer_conflicts x WHERE x.customer_id = c.customer_id)
    ) AS accepted
  FROM customer_rows c
),
stored_customers AS (
  SELECT customer_id, segment, town, postal_code, joined_on, household_size, floor_area_m2
  FROM customer_checked WHERE accepted
),
-- Meters: as customers, and the owner must be a stored customer.
meter_rows AS (SELECT DISTINCT * FROM meters),
meter_conflicts AS (
  SELECT meter_id FROM meter_rows WHERE meter_id IS NOT NULL GROUP BY meter_id HAVING count(*) > 1
),
meter_checked AS (
  SELECT m.*, (
      m.meter_id IS NOT NULL AND length(m.meter_id) <= 12
      AND m.customer_id IS NOT NULL AND length(m.customer_id) <= 10
      AND EXISTS (SELECT 1 FROM stored_customers c WHERE c.customer_id = m.customer_id)
      AND coalesce(m.zone IN ('Lac-Nord', 'Haute-Ville', 'Plaine-Est', 'Quai-Sud', 'Docks', 'Bois-Ouest', 'Vieux-Moulin', 'Campus-Tech'), FALSE)
      AND coalesce(m.customer_type IN ('residentiel', 'professionnel', 'industriel'), FALSE)
      AND coalesce(m.kva IN (6, 9, 12, 36, 120, 250), FALSE)
      AND (m.heating_type IS NULL OR m.heating_type IN ('electrique', 'gaz', 'reseau_chaleur', 'autre'))
      AND coalesce(m.meter_type IN ('communicant', 'ancien'), FALSE)
      AND coalesce(m.status IN ('actif', 'resilie'), FALSE)
      AND NOT EXISTS (SELECT 1 FROM meter_conflicts x WHERE x.meter_id = m.meter_id)
    ) AS accepted
  FROM meter_rows m
),
stored_meters AS (
  SELECT meter_id, customer_id, zone, customer_type, kva, heating_type, meter_type, installed_on, status
  FROM meter_checked WHERE accepted
),
-- Weather: first report per (date, zone), degree-days, then the rules.
weather_kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY date, zone ORDER BY seq) AS rn FROM weather) WHERE rn = 1
),
weather_checked AS (
  SELECT w.*, (
      coalesce(w.zone IN ('Lac-Nord', 'Haute-Ville', 'Plaine-Est', 'Quai-Sud', 'Docks', 'Bois-Ouest', 'Vieux-Moulin', 'Campus-Tech'), FALSE)
      AND NOT coalesce(w.temp_min > w.temp_max, FALSE)
      AND (w.temp_mean IS NULL OR abs(round(w.temp_mean, 1)) < 1000)
      AND (w.temp_min IS NULL OR abs(round(w.temp_min, 1)) < 1000)
      AND (w.temp_max IS NULL OR abs(round(w.temp_max, 1)) < 1000)
    ) AS accepted
  FROM weather_kept w
),
stored_weather AS (
  SELECT date, zone,
    CAST(temp_mean AS DECIMAL(4,1)) AS temp_mean,
    CAST(temp_min AS DECIMAL(4,1)) AS temp_min,
    CAST(temp_max AS DECIMAL(4,1)) AS temp_max,
    CAST(CASE WHEN temp_mean IS NOT NULL AND CAST(temp_mean AS DECIMAL(5,1)) < 17.0
              THEN 17.0 - CAST(temp_mean AS DECIMAL(5,1)) ELSE 0 END AS DECIMAL(4,1)) AS hdd
  FROM weather_checked WHERE accepted
),
-- Readings: cleaned rows of stored meters with a valid or missing zone and energy that fits.
reading_checked AS (
  SELECT r.*, (
      r.meter_id IS NOT NULL AND length(r.meter_id) <= 12
      AND EXISTS (SELECT 1 FROM stored_meters m WHERE m.meter_id = r.meter_id)
      AND (r.zone IS NULL OR r.zone IN ('Lac-Nord', 'Haute-Ville', 'Plaine-Est', 'Quai-Sud', 'Docks', 'Bois-Ouest', 'Vieux-Moulin', 'Campus-Tech'))
      AND NOT coalesce(r.kwh > 999999.99, FALSE)
    ) AS accepted
  FROM cleaned_readings r
),
stored_readings AS (
  SELECT meter_id, date, CAST(kwh AS DECIMAL(8,2)) AS kwh, zone FROM reading_checked WHERE accepted
),
measured_readings AS (
  SELECT meter_id, date, CAST(kwh AS DECIMAL(8,2)) AS kwh, zone FROM reading_checked WHERE accepted AND NOT imputed
),
-- The analytic table: stored readings with meter, customer and same-zone weather attributes.
analytic AS (
  SELECT r.meter_id, r.date, CAST(r.kwh AS DOUBLE) AS kwh, r.zone, m.customer_type, m.heating_type,
         CAST(m.kva AS INTEGER) AS kva, c.segment, CAST(c.floor_area_m2 AS INTEGER) AS floor_area_m2,
         CAST(c.household_size AS INTEGER) AS household_size,
         CAST(w.temp_mean AS DOUBLE) AS temp_mean, CAST(w.hdd AS DOUBLE) AS hdd,
         CAST(month(r.date) AS INTEGER) AS month, CAST(year(r.date) AS INTEGER) AS year,
         CAST(isodow(r.date) - 1 AS INTEGER) AS weekday, isodow(r.date) >= 6 AS weekend,
         CASE WHEN month(r.date) IN (12, 1, 2) THEN 'winter' WHEN month(r.date) IN (3, 4, 5) THEN 'spring'
              WHEN month(r.date) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season
  FROM stored_readings r
  JOIN stored_meters m ON r.meter_id = m.meter_id
  JOIN stored_customers c ON m.customer_id = c.customer_id
  JOIN stored_weather w ON w.date = r.date AND w.zone = r.zone
),
-- Fraud features: per meter over its stored readings in date order.
reading_positions AS (
  SELECT r.meter_id, CAST(r.kwh AS DOUBLE) AS kwh, m.kva, m.customer_type,
         row_number() OVER (PARTITION BY r.meter_id ORDER BY r.date) - 1 AS pos,
         count(*) OVER (PARTITION BY r.meter_id) - row_number() OVER (PARTITION BY r.meter_id ORDER BY r.date) AS from_end,
         r.kwh AS kwh_dec
  FROM stored_readings r JOIN stored_meters m ON r.meter_id = m.meter_id
),
meter_profiles AS (
  SELECT meter_id,
    CAST(sum(CAST(kwh_dec AS DECIMAL(30,6))) AS DOUBLE) / count(kwh_dec) AS mean_kwh,
    stddev_samp(kwh) AS std_kwh,
    count(*) FILTER (WHERE kwh = 0) AS n_zero,
    count(kwh) AS n_days,
    CAST(any_value(kva) AS INTEGER) AS kva,
    any_value(customer_type) AS customer_type,
    CAST(sum(CAST(kwh_dec AS DECIMAL(30,6))) FILTER (WHERE from_end < 90) AS DOUBLE) / count(kwh_dec) FILTER (WHERE from_end < 90) AS last_mean,
    CAST(sum(CAST(kwh_dec AS DECIMAL(30,6))) FILTER (WHERE pos < 90) AS DOUBLE) / count(kwh_dec) FILTER (WHERE pos < 90) AS first_mean
  FROM reading_positions GROUP BY meter_id
),
peer_medians AS (
  SELECT customer_type, median(mean_kwh) AS peer_median FROM meter_profiles WHERE customer_type IS NOT NULL GROUP BY customer_type
),
fraud_labels AS (SELECT DISTINCT meter_id FROM fraud_cases WHERE meter_id IS NOT NULL),
fraud_features AS (
  SELECT p.meter_id, p.mean_kwh, p.std_kwh, p.n_zero, p.n_days, p.kva, p.customer_type,
    CASE WHEN p.mean_kwh <> 0 THEN p.std_kwh / p.mean_kwh END AS cv,
    CASE WHEN p.kva <> 0 THEN p.mean_kwh / p.kva END AS kwh_per_kva,
    CASE WHEN p.first_mean <> 0 THEN p.last_mean / p.first_mean END AS drop_ratio,
    CASE WHEN q.peer_median <> 0 THEN p.mean_kwh / q.peer_median END AS peer_ratio,
    CAST(CASE WHEN l.meter_id IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS is_fraud
  FROM meter_profiles p
  LEFT JOIN peer_medians q ON p.customer_type = q.customer_type
  LEFT JOIN fraud_labels l ON p.meter_id = l.meter_id
),
-- Daily demand over the analytic table.
daily_demand AS (
  SELECT date,
    CAST(sum(CAST(kwh AS DECIMAL(30,6))) AS DOUBLE) / 1000 AS mwh,
    CAST(sum(CAST(temp_mean AS DECIMAL(30,6))) AS DOUBLE) / count(temp_mean) AS temp,
    CAST(sum(CAST(hdd AS DECIMAL(30,6))) AS DOUBLE) / count(hdd) AS hdd,
    CAST(month(date) AS INTEGER) AS month, CAST(isodow(date) - 1 AS INTEGER) AS weekday,
    CAST(CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS weekend
  FROM analytic WHERE kwh IS NOT NULL GROUP BY date
),
forecast_frame AS (
  SELECT * FROM (
    SELECT date, mwh, temp, hdd, month, weekday, weekend,
      lag(mwh, 1) OVER (ORDER BY date) AS lag1,
      lag(mwh, 7) OVER (ORDER BY date) AS lag7,
      CASE WHEN count(mwh) OVER (ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7
           THEN avg(mwh) OVER (ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS roll7
    FROM daily_demand
  ) WHERE mwh IS NOT NULL AND temp IS NOT NULL AND hdd IS NOT NULL AND lag1 IS NOT NULL AND lag7 IS NOT NULL AND roll7 IS NOT NULL
)
