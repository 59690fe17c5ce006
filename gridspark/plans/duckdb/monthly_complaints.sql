SELECT CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS n_complaints,
  CAST(sum(CAST(satisfaction AS DECIMAL(30,6))) AS DOUBLE) / count(satisfaction) AS mean_satisfaction
FROM complaints WHERE date IS NOT NULL GROUP BY date_trunc('month', date)
