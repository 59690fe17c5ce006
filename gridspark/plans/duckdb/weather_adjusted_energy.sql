WITH measured AS (
  SELECT a.meter_id, a.year, a.kwh, a.hdd FROM analytic a
  JOIN measured_readings r ON r.meter_id = a.meter_id AND r.date = a.date WHERE a.temp_mean IS NOT NULL
),
slopes AS (
  SELECT meter_id, CASE WHEN min(hdd) < max(hdd) THEN regr_slope(kwh, hdd) END AS slope FROM measured GROUP BY meter_id
)
SELECT meter_id, year, count(*) AS n_days, avg(kwh) AS mean_kwh, avg(hdd) AS mean_hdd, any_value(slope) AS slope,
  avg(kwh) + any_value(slope) * ((SELECT avg(CAST(hdd AS DOUBLE)) FROM stored_weather WHERE temp_mean IS NOT NULL) - avg(hdd)) AS adjusted_kwh
FROM measured JOIN slopes USING (meter_id) GROUP BY meter_id, year
