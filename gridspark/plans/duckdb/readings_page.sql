SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY meter_id, date) AS BIGINT) AS position, meter_id, date, kwh, zone
  FROM stored_readings
) WHERE position <= 100
