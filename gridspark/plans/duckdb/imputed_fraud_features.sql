WITH med AS (
  SELECT median(drop_ratio) AS d, median(peer_ratio) AS p, median(kwh_per_kva) AS k, median(cv) AS c,
         median(CAST(n_zero AS DOUBLE)) AS z
  FROM fraud_features
)
SELECT meter_id, is_fraud, coalesce(drop_ratio, d) AS drop_ratio, coalesce(peer_ratio, p) AS peer_ratio,
  coalesce(kwh_per_kva, k) AS kwh_per_kva, coalesce(cv, c) AS cv, coalesce(CAST(n_zero AS DOUBLE), z) AS n_zero
FROM fraud_features, med
