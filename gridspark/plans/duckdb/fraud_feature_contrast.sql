SELECT is_fraud, count(*) AS n_meters, median(drop_ratio) AS drop_ratio, median(peer_ratio) AS peer_ratio,
  median(kwh_per_kva) AS kwh_per_kva, median(cv) AS cv, median(CAST(n_zero AS DOUBLE)) AS n_zero, median(mean_kwh) AS mean_kwh
FROM fraud_features GROUP BY is_fraud
