SELECT CAST(row_number() OVER (ORDER BY score DESC, meter_id) AS INTEGER) AS rank, meter_id, score, is_fraud, drop_ratio, peer_ratio
FROM (SELECT *, -coalesce(drop_ratio, 1.0) AS score FROM fraud_features)
ORDER BY score DESC, meter_id LIMIT 50
