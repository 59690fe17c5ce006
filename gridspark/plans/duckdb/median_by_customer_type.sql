SELECT customer_type, median(kwh) AS median_kwh, count(*) AS n_rows
FROM analytic WHERE kwh IS NOT NULL AND customer_type IS NOT NULL GROUP BY customer_type
