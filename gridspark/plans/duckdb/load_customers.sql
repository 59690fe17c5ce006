SELECT * FROM stored_customers
