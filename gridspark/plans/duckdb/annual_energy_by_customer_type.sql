SELECT customer_type, CAST(sum(CAST(kwh AS DECIMAL(30,6))) AS DOUBLE) / 2 / 1e6 AS gwh_per_year
FROM analytic WHERE kwh IS NOT NULL AND customer_type IS NOT NULL GROUP BY customer_type
