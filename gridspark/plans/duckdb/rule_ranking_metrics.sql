WITH scored AS (SELECT -coalesce(drop_ratio, 1.0) AS score, is_fraud FROM fraud_features),
per_score AS (SELECT score, sum(is_fraud) AS pos, count(*) - sum(is_fraud) AS neg FROM scored GROUP BY score),
cum AS (SELECT *, sum(pos) OVER (ORDER BY score DESC) AS cum_pos, sum(neg) OVER (ORDER BY score DESC) AS cum_neg FROM per_score),
totals AS (SELECT count(*) AS n_meters, sum(is_fraud) AS n_frauds FROM scored)
SELECT t.n_meters, CAST(t.n_frauds AS BIGINT) AS n_frauds,
  CASE WHEN t.n_frauds > 0 AND t.n_meters - t.n_frauds > 0 THEN
    (SELECT sum(pos * ((t.n_meters - t.n_frauds) - cum_neg) + 0.5 * pos * neg) FROM cum) / (t.n_frauds * (t.n_meters - t.n_frauds)) END AS roc_auc,
  CASE WHEN t.n_frauds > 0 AND t.n_meters - t.n_frauds > 0 THEN
    (SELECT sum(pos * cum_pos / (cum_pos + cum_neg)) FROM cum) / t.n_frauds END AS average_precision
FROM totals t
