WITH c AS (SELECT DISTINCT * FROM customers), m AS (SELECT DISTINCT * FROM meters), w AS (SELECT DISTINCT * FROM weather),
checks AS (
  SELECT 'customers' AS "table", customer_id AS row_id, col AS "column", problem FROM c, (VALUES
      ('customer_id', 'null'), ('segment', 'null'), ('town', 'null'), ('postal_code', 'null'),
      ('customer_id', 'too_long'), ('segment', 'too_long'), ('town', 'too_long'), ('postal_code', 'too_long')) v(col, problem)
  WHERE CASE col || '/' || problem
    WHEN 'customer_id/null' THEN customer_id IS NULL WHEN 'segment/null' THEN segment IS NULL
    WHEN 'town/null' THEN town IS NULL WHEN 'postal_code/null' THEN postal_code IS NULL
    WHEN 'customer_id/too_long' THEN length(customer_id) > 10 WHEN 'segment/too_long' THEN length(segment) > 20
    WHEN 'town/too_long' THEN length(town) > 50 WHEN 'postal_code/too_long' THEN length(postal_code) > 10 END
  UNION ALL
  SELECT 'meters', meter_id, col, problem FROM m, (VALUES
      ('meter_id', 'null'), ('customer_id', 'null'), ('zone', 'null'), ('customer_type', 'null'), ('kva', 'null'),
      ('meter_type', 'null'), ('status', 'null'), ('meter_id', 'too_long'), ('customer_id', 'too_long'),
      ('zone', 'too_long'), ('customer_type', 'too_long'), ('heating_type', 'too_long'), ('meter_type', 'too_long'),
      ('status', 'too_long')) v(col, problem)
  WHERE CASE col || '/' || problem
    WHEN 'meter_id/null' THEN meter_id IS NULL WHEN 'customer_id/null' THEN customer_id IS NULL
    WHEN 'zone/null' THEN zone IS NULL WHEN 'customer_type/null' THEN customer_type IS NULL
    WHEN 'kva/null' THEN kva IS NULL WHEN 'meter_type/null' THEN meter_type IS NULL WHEN 'status/null' THEN status IS NULL
    WHEN 'meter_id/too_long' THEN length(meter_id) > 12 WHEN 'customer_id/too_long' THEN length(customer_id) > 10
    WHEN 'zone/too_long' THEN length(zone) > 30 WHEN 'customer_type/too_long' THEN length(customer_type) > 20
    WHEN 'heating_type/too_long' THEN length(heating_type) > 20 WHEN 'meter_type/too_long' THEN length(meter_type) > 20
    WHEN 'status/too_long' THEN length(status) > 20 END
  UNION ALL
  SELECT 'weather', CAST(seq AS VARCHAR), col, problem FROM w, (VALUES
      ('date', 'null'), ('zone', 'null'), ('zone', 'too_long'),
      ('temp_mean', 'overflow'), ('temp_min', 'overflow'), ('temp_max', 'overflow')) v(col, problem)
  WHERE CASE col || '/' || problem
    WHEN 'date/null' THEN date IS NULL WHEN 'zone/null' THEN zone IS NULL WHEN 'zone/too_long' THEN length(zone) > 50
    WHEN 'temp_mean/overflow' THEN abs(round(temp_mean, 1)) >= 1000
    WHEN 'temp_min/overflow' THEN abs(round(temp_min, 1)) >= 1000
    WHEN 'temp_max/overflow' THEN abs(round(temp_max, 1)) >= 1000 END
  UNION ALL
  SELECT 'readings', meter_id || '|' || CAST(date AS VARCHAR), col, problem FROM cleaned_readings, (VALUES
      ('meter_id', 'null'), ('date', 'null'), ('meter_id', 'too_long'), ('zone', 'too_long'), ('kwh', 'overflow')) v(col, problem)
  WHERE CASE col || '/' || problem
    WHEN 'meter_id/null' THEN meter_id IS NULL WHEN 'date/null' THEN date IS NULL
    WHEN 'meter_id/too_long' THEN length(meter_id) > 12 WHEN 'zone/too_long' THEN length(zone) > 50
    WHEN 'kwh/overflow' THEN abs(round(kwh, 2)) >= 1000000 END
)
SELECT * FROM checks
