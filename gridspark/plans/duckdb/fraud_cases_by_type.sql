SELECT fraud_type, n_cases, CAST(row_number() OVER (ORDER BY n_cases DESC, fraud_type) AS INTEGER) AS rank
FROM (SELECT fraud_type, count(*) AS n_cases FROM fraud_cases WHERE fraud_type IS NOT NULL GROUP BY fraud_type)
