SELECT weekend, median(kwh) AS median_kwh, count(*) AS n_rows
FROM analytic WHERE kwh IS NOT NULL AND customer_type = 'residentiel' GROUP BY weekend
