WITH ranked AS (
  SELECT is_fraud, row_number() OVER (ORDER BY -coalesce(drop_ratio, 1.0) DESC, meter_id) AS rank FROM fraud_features
), ns AS (SELECT unnest([24, 50, 70, 100]) AS n)
SELECT CAST(ns.n AS INTEGER) AS n, CAST(coalesce(sum(CASE WHEN r.rank <= ns.n AND r.is_fraud = 1 THEN 1 ELSE 0 END), 0) AS BIGINT) AS frauds_found,
  CASE WHEN (SELECT sum(is_fraud) FROM fraud_features) > 0
       THEN CAST(coalesce(sum(CASE WHEN r.rank <= ns.n AND r.is_fraud = 1 THEN 1 ELSE 0 END), 0) AS DOUBLE) / (SELECT sum(is_fraud) FROM fraud_features) END AS recall
FROM ns, ranked r GROUP BY ns.n
