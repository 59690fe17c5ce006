WITH c AS (SELECT DISTINCT * FROM customers), m AS (SELECT DISTINCT * FROM meters), w AS (SELECT DISTINCT * FROM weather)
SELECT 'customers' AS "table", customer_id AS row_id, 'segment' AS rule, segment AS value FROM c
  WHERE segment IS NOT NULL AND segment NOT IN ('particulier', 'petit_pro', 'entreprise', 'collectivite')
UNION ALL SELECT 'customers', customer_id, 'household_size', CAST(household_size AS VARCHAR) FROM c
  WHERE household_size IS NOT NULL AND household_size NOT BETWEEN 1 AND 5
UNION ALL SELECT 'meters', meter_id, 'zone', zone FROM m WHERE zone IS NOT NULL AND zone NOT IN ('Lac-Nord', 'Haute-Ville', 'Plaine-Est', 'Quai-Sud', 'Docks', 'Bois-Ouest', 'Vieux-Moulin', 'Campus-Tech')
UNION ALL SELECT 'meters', meter_id, 'customer_type', customer_type FROM m
  WHERE customer_type IS NOT NULL AND customer_type NOT IN ('residentiel', 'professionnel', 'industriel')
UNION ALL SELECT 'meters', meter_id, 'kva', CAST(kva AS VARCHAR) FROM m WHERE kva IS NOT NULL AND kva NOT IN (6, 9, 12, 36, 120, 250)
UNION ALL SELECT 'meters', meter_id, 'heating_type', heating_type FROM m
  WHERE heating_type IS NOT NULL AND heating_type NOT IN ('electrique', 'gaz', 'reseau_chaleur', 'autre')
UNION ALL SELECT 'meters', meter_id, 'meter_type', meter_type FROM m WHERE meter_type IS NOT NULL AND meter_type NOT IN ('communicant', 'ancien')
UNION ALL SELECT 'meters', meter_id, 'status', status FROM m WHERE status IS NOT NULL AND status NOT IN ('actif', 'resilie')
UNION ALL SELECT 'weather', CAST(seq AS VARCHAR), 'zone', zone FROM w WHERE zone IS NOT NULL AND zone NOT IN ('Lac-Nord', 'Haute-Ville', 'Plaine-Est', 'Quai-Sud', 'Docks', 'Bois-Ouest', 'Vieux-Moulin', 'Campus-Tech')
UNION ALL SELECT 'weather', CAST(seq AS VARCHAR), 'temp_order', CAST(temp_min AS VARCHAR) || '>' || CAST(temp_max AS VARCHAR) FROM w
  WHERE temp_min > temp_max
UNION ALL SELECT 'readings', meter_id || '|' || CAST(date AS VARCHAR), 'zone', zone FROM cleaned_readings
  WHERE zone IS NOT NULL AND zone NOT IN ('Lac-Nord', 'Haute-Ville', 'Plaine-Est', 'Quai-Sud', 'Docks', 'Bois-Ouest', 'Vieux-Moulin', 'Campus-Tech')
UNION ALL SELECT 'readings', meter_id || '|' || CAST(date AS VARCHAR), 'kwh', CAST(kwh AS VARCHAR) FROM cleaned_readings WHERE kwh < 0
