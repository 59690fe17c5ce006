SELECT (SELECT count(*) FROM daily_readings) AS rows_read,
  (SELECT count(*) FROM daily_readings) - count(*) AS duplicates_dropped,
  count(*) FILTER (WHERE level > 0) AS values_invalid,
  count(*) FILTER (WHERE level BETWEEN 1 AND 3) AS values_imputed,
  count(*) FILTER (WHERE level = 4) AS values_set_to_zero,
  count(*) FILTER (WHERE kwh IS NULL) AS values_still_missing,
  CAST(0 AS BIGINT) AS rows_already_stored,
  count(*) AS rows_to_insert
FROM cleaned_readings
