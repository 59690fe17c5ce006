SELECT meter_id, date, kwh, zone, imputed FROM cleaned_readings
