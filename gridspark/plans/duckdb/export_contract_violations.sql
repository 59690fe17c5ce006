SELECT 'customers' AS "table", customer_id AS row_id, 'joined_on' AS field FROM stored_customers WHERE joined_on IS NULL
UNION ALL SELECT 'customers', customer_id, 'floor_area_m2' FROM stored_customers WHERE floor_area_m2 IS NULL
UNION ALL SELECT 'meters', meter_id, 'heating_type' FROM stored_meters WHERE heating_type IS NULL
UNION ALL SELECT 'meters', meter_id, 'installed_on' FROM stored_meters WHERE installed_on IS NULL
UNION ALL SELECT 'weather', CAST(date AS VARCHAR) || '|' || zone, 'temp_mean' FROM stored_weather WHERE temp_mean IS NULL
UNION ALL SELECT 'weather', CAST(date AS VARCHAR) || '|' || zone, 'temp_min' FROM stored_weather WHERE temp_min IS NULL
UNION ALL SELECT 'weather', CAST(date AS VARCHAR) || '|' || zone, 'temp_max' FROM stored_weather WHERE temp_max IS NULL
UNION ALL SELECT 'weather', CAST(date AS VARCHAR) || '|' || zone, 'hdd' FROM stored_weather WHERE hdd IS NULL
UNION ALL SELECT 'readings', meter_id || '|' || CAST(date AS VARCHAR), 'kwh' FROM stored_readings WHERE kwh IS NULL
UNION ALL SELECT 'readings', meter_id || '|' || CAST(date AS VARCHAR), 'zone' FROM stored_readings WHERE zone IS NULL
