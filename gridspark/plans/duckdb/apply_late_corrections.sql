WITH valid_rows AS (
  SELECT meter_id, date, seq, round(TRY_CAST(regexp_replace(kwh, '^\s+|\s+$', '', 'g') AS DECIMAL(28,9)), 2) AS value
  FROM daily_readings
  WHERE regexp_full_match(regexp_replace(kwh, '^\s+|\s+$', '', 'g'), '[0-9]+(\.[0-9]+)?')
),
latest AS (
  SELECT * FROM valid_rows WHERE value <= 999999.99
  QUALIFY row_number() OVER (PARTITION BY meter_id, date ORDER BY seq DESC) = 1
)
SELECT r.meter_id, r.date, CAST(coalesce(l.value, r.kwh) AS DECIMAL(8,2)) AS kwh, r.kwh AS stored_kwh, r.zone,
  l.seq AS source_seq, coalesce(l.value <> r.kwh, FALSE) AS changed
FROM stored_readings r LEFT JOIN latest l ON l.meter_id = r.meter_id AND l.date = r.date
