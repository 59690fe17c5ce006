SELECT count(*) AS n_incidents, CAST(2 AS INTEGER) AS years, CAST(floor(count(*) / 2) AS BIGINT) AS per_year
FROM (SELECT DISTINCT * FROM incidents)
