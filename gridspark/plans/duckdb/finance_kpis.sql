WITH energy AS (
  SELECT CAST(coalesce(sum(CAST(kwh AS DECIMAL(30,6))), 0) AS DOUBLE) AS total,
         CAST(coalesce(sum(CAST(kwh AS DECIMAL(30,6))) FILTER (WHERE customer_type = 'industriel'), 0) AS DOUBLE) AS ind
  FROM analytic WHERE kwh IS NOT NULL
)
SELECT total / 2 / 1e6 AS gwh_per_year,
  CASE WHEN total <> 0 THEN 100 * ind / total END AS industrial_share_pct,
  (SELECT count(*) FROM fraud_cases) AS n_fraud_cases
FROM energy
