SELECT zone, median_kwh, CAST(row_number() OVER (ORDER BY median_kwh DESC, zone) AS INTEGER) AS rank
FROM (SELECT zone, median(kwh) AS median_kwh FROM analytic WHERE kwh IS NOT NULL AND zone IS NOT NULL GROUP BY zone)
