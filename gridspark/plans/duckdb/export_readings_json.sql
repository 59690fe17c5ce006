SELECT * FROM stored_readings
