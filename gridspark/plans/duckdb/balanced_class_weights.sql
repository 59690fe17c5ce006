WITH counts AS (SELECT is_fraud, count(*) AS n_class FROM fraud_features GROUP BY is_fraud),
totals AS (SELECT sum(n_class) AS n, count(*) AS classes FROM counts)
SELECT f.meter_id, f.is_fraud, CAST(t.n AS DOUBLE) / (t.classes * c.n_class) AS weight
FROM fraud_features f JOIN counts c ON f.is_fraud = c.is_fraud, totals t
