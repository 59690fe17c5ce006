SELECT * FROM stored_meters
