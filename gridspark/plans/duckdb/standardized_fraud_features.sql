WITH med AS (
  SELECT median(drop_ratio) AS d, median(peer_ratio) AS p, median(kwh_per_kva) AS k, median(cv) AS c,
         median(CAST(n_zero AS DOUBLE)) AS z
  FROM fraud_features
), imp AS (
  SELECT meter_id, is_fraud, coalesce(drop_ratio, d) AS drop_ratio, coalesce(peer_ratio, p) AS peer_ratio,
    coalesce(kwh_per_kva, k) AS kwh_per_kva, coalesce(cv, c) AS cv, coalesce(CAST(n_zero AS DOUBLE), z) AS n_zero
  FROM fraud_features, med
), s AS (
  SELECT avg(drop_ratio) AS m1, stddev_pop(drop_ratio) AS s1, avg(peer_ratio) AS m2, stddev_pop(peer_ratio) AS s2,
         avg(kwh_per_kva) AS m3, stddev_pop(kwh_per_kva) AS s3, avg(cv) AS m4, stddev_pop(cv) AS s4,
         avg(n_zero) AS m5, stddev_pop(n_zero) AS s5
  FROM imp
)
SELECT meter_id, is_fraud,
  CASE WHEN s1 > 0 THEN (drop_ratio - m1) / s1 ELSE 0.0 END AS drop_ratio,
  CASE WHEN s2 > 0 THEN (peer_ratio - m2) / s2 ELSE 0.0 END AS peer_ratio,
  CASE WHEN s3 > 0 THEN (kwh_per_kva - m3) / s3 ELSE 0.0 END AS kwh_per_kva,
  CASE WHEN s4 > 0 THEN (cv - m4) / s4 ELSE 0.0 END AS cv,
  CASE WHEN s5 > 0 THEN (n_zero - m5) / s5 ELSE 0.0 END AS n_zero
FROM imp, s
